WITH leaders AS (
    FROM result_of_import_origins_view ORDER BY cif_usd DESC NULLS FIRST, pais_origen LIMIT 5
)
SELECT anio_mes, pais_origen, round(sum(imponible_usd) * 0.000001, 2) AS cif_millones
FROM items SEMI JOIN leaders USING (pais_origen) WHERE operacion = 'IMPORTACION' GROUP BY ALL
ORDER BY pais_origen, anio_mes NULLS LAST
