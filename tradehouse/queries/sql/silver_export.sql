WITH exported AS (
    SELECT 'item' AS nivel, file_month, oficializacion, imponible_usd::DECIMAL(19, 3) AS amount,
           mercaderia AS goods, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields
    FROM result_of_clean_items
    UNION ALL
    SELECT 'subitem', file_month, oficializacion, cantidad_subitem,
           desc_subitem, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM result_of_clean_subitems
)
SELECT nivel, file_month, count(*) AS row_count,
       sum(len(fields) - list_count(fields))::BIGINT AS null_cells,
       min(oficializacion) AS first_filing, sum(amount) AS amount,
       coalesce(sum(length(goods)), 0)::BIGINT AS text_chars
FROM exported WHERE file_month BETWEEN 1 AND 12 GROUP BY ALL
