WITH supplies AS (
    SELECT posicion, pais_origen, sum(imponible_usd) AS value
    FROM items WHERE upper(operacion) = 'IMPORTACION' GROUP BY ALL HAVING value > 0
)
SELECT posicion AS posicion_ncm, count(*) AS origins, sum(value) AS cif_usd,
       first(pais_origen ORDER BY value DESC, pais_origen) AS main_origin,
       max(value) AS main_cif_usd,
       round((main_cif_usd * 10000000)::HUGEINT // (cif_usd * 100)::HUGEINT * 0.001, 2)
           AS main_share_pct
FROM supplies GROUP BY posicion
