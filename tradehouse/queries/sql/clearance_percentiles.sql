WITH groups AS (
    SELECT aduana, canal, count(*) AS items,
           list_sort(list((cancelacion - oficializacion)::INTEGER)) AS spans
    FROM items WHERE cancelacion - oficializacion IS NOT NULL GROUP BY ALL
)
SELECT aduana, canal, items, spans[(items * 50 + 99) // 100] AS p50_days,
       spans[(items * 90 + 99) // 100] AS p90_days, spans[(items * 99 + 99) // 100] AS p99_days
FROM groups
