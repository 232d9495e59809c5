SELECT pais_origen, round(sum(imponible_usd) * 0.000001, 2) AS cif_millones, count(*) AS items
FROM items WHERE upper(operacion) = 'IMPORTACION' GROUP BY pais_origen
ORDER BY sum(imponible_usd) DESC NULLS FIRST, pais_origen LIMIT 10
