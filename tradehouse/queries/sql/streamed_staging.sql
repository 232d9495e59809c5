WITH arrived AS (
    SELECT 'item' AS nivel, * FROM cleaned_bronze_item
    UNION ALL BY NAME SELECT 'subitem' AS nivel, * FROM cleaned_bronze_subitem
)
SELECT nivel, file_month, count(*) AS row_count, count(*) - count(oficializacion) AS undated_rows,
       count(oficializacion)
           FILTER ([year(oficializacion), month(oficializacion)] < [2025, file_month])
           AS late_rows,
       sum(coalesce(imponible_usd::DECIMAL(19, 3), cantidad_subitem)) AS amount
FROM arrived GROUP BY ALL
