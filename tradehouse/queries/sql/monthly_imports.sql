SELECT anio_mes, round(sum(imponible_usd) * 0.000001, 2) AS cif_millones
FROM items WHERE operacion = 'IMPORTACION' AND anio = 2025 GROUP BY ALL ORDER BY anio_mes
