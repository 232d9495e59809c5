WITH paid AS (
    SELECT acuerdo, pais_origen, count(*) AS items,
           count(derecho) FILTER (imponible_usd IS NOT NULL) AS duty_items,
           sum(derecho) FILTER (imponible_usd IS NOT NULL) AS duty_usd,
           sum(imponible_usd) FILTER (derecho IS NOT NULL) AS duty_cif_usd,
           count(total) FILTER (imponible_usd IS NOT NULL) AS taxes_items,
           sum(total) FILTER (imponible_usd IS NOT NULL) AS taxes_usd,
           sum(imponible_usd) FILTER (total IS NOT NULL) AS taxes_cif_usd
    FROM items WHERE upper(operacion) = 'IMPORTACION' GROUP BY ALL
)
SELECT *,
       round((duty_usd * 10000000)::HUGEINT // nullif(duty_cif_usd * 100, 0)::HUGEINT * 0.001, 2)
           AS duty_pct,
       round((taxes_usd * 10000000)::HUGEINT // nullif(taxes_cif_usd * 100, 0)::HUGEINT * 0.001, 2)
           AS taxes_pct
FROM paid
