WITH either_level AS (
    SELECT true AS is_item, * FROM cleaned_bronze_item
    UNION ALL BY NAME SELECT false AS is_item, * FROM cleaned_bronze_subitem
), sums AS (
    SELECT despacho_cifrado, item, count(*) FILTER (is_item) AS item_rows,
           count(*) FILTER (NOT is_item) AS subitem_rows, sum(fob_usd) AS fob_usd,
           round(sum(cantidad_subitem::DECIMAL(20, 3) * precio_unitario), 2) AS subitem_usd
    FROM either_level WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN item_rows = 0 THEN 'no_item'
               WHEN subitem_rows = 0 THEN 'no_subitems'
               WHEN fob_usd - subitem_usd IS NULL THEN 'no_value'
               WHEN abs(fob_usd - subitem_usd) * 100 > abs(fob_usd) THEN 'differs'
               ELSE 'agrees' END AS status
FROM sums
