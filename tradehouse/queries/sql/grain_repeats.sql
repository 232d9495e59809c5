WITH deliveries AS (
    SELECT 'item' AS nivel, * FROM result_of_clean_items
    UNION ALL BY NAME
    SELECT 'subitem' AS nivel, * FROM result_of_clean_subitems
)
SELECT nivel, despacho_cifrado, item, numero_subitem, count(*) AS row_count,
       count(DISTINCT file_month) AS file_months,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (file_month)))) AS variants
FROM deliveries GROUP BY ALL HAVING count(*) > 1
