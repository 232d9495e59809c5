WITH months AS (
    SELECT anio_mes, round(sum(imponible_usd) * 0.000001, 2) AS cif_millones,
           row_number() OVER (ORDER BY sum(imponible_usd) DESC NULLS FIRST, anio_mes) AS "MAXIMO",
           row_number() OVER (ORDER BY sum(imponible_usd) NULLS LAST, anio_mes) AS "MINIMO"
    FROM items WHERE operacion = 'IMPORTACION' AND anio = 2025 GROUP BY anio_mes
)
SELECT anio_mes, cif_millones, tipo FROM months UNPIVOT (place FOR tipo IN ("MAXIMO", "MINIMO"))
WHERE place = 1 ORDER BY tipo
