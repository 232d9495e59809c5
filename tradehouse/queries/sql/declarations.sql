WITH either_level AS (
    FROM cleaned_bronze_item
    UNION ALL BY NAME SELECT despacho_cifrado, true AS is_subitem FROM cleaned_bronze_subitem
)
SELECT despacho_cifrado, count(*) - count(is_subitem) AS items, count(is_subitem) AS subitems,
       count(DISTINCT posicion) FILTER (posicion <> 'ND') AS tariff_codes,
       min(oficializacion) AS filed, max(cancelacion) AS closed,
       (closed - filed)::INTEGER AS clearance_days,
       sum(imponible_usd) AS cif_usd, sum(total) AS tributos_total
FROM either_level WHERE despacho_cifrado IS NOT NULL GROUP BY despacho_cifrado
