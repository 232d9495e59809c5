WITH raw_cells AS (
    SELECT 'item' AS nivel, column_name, cell
    FROM bronze_item
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
    UNION ALL
    SELECT 'subitem', column_name, cell
    FROM bronze_subitem
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
), given AS (
    SELECT nivel, column_name, count(*) AS row_count, count(*) FILTER (
        cell NOT IN (
            '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) AND NOT regexp_full_match(cell, '[\pZ\t-\r\x1c-\x1f\x85]*(\\N)?[\pZ\t-\r\x1c-\x1f\x85]*')
    ) AS given
    FROM raw_cells GROUP BY ALL
), kept AS (
    SELECT nivel, source AS column_name, count(cell) AS kept FROM cells GROUP BY ALL
)
SELECT nivel, column_name, coalesce(row_count - given, 0) AS missing,
       coalesce(given - kept, 0) AS unreadable, coalesce(kept, 0) AS kept
FROM csv_headers LEFT JOIN given USING (nivel, column_name)
LEFT JOIN kept USING (nivel, column_name)
