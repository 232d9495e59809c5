-- Every cleaned value of both levels as text, one per row.
SELECT 'item' AS nivel, *
FROM (SELECT COLUMNS(* EXCLUDE (file_month))::VARCHAR FROM result_of_clean_items)
UNPIVOT INCLUDE NULLS (cell FOR source IN (COLUMNS(*)))
UNION ALL
SELECT 'subitem', *
FROM (SELECT COLUMNS(* EXCLUDE (file_month))::VARCHAR FROM result_of_clean_subitems)
UNPIVOT INCLUDE NULLS (cell FOR source IN (COLUMNS(*)))
