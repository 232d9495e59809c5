WITH uses AS (
    SELECT 'fact_' || nivel AS fact_name, source, cell, 1 AS counts FROM cells
)
SELECT fact_name, key_column, count(counts) AS row_count,
       count(counts) - count(cell) AS null_source,
       count(cell) FILTER (cell = unknown) AS named_unknown,
       count(cell) FILTER (clave IS NULL) AS unmatched,
       null_source + named_unknown + unmatched AS unknown_rows
FROM fact_keys
JOIN dimensions USING (dim_name)
LEFT JOIN uses USING (fact_name, source)
LEFT JOIN members ON members.dim_name = fact_keys.dim_name AND clave = cell
GROUP BY fact_name, key_column
