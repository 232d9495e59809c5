SELECT pais_origen, anio_mes, operacion, count(*) AS items, sum(imponible_usd) AS cif_usd,
       sum(fob_usd) AS fob_usd, max(file_month) AS last_file_month
FROM items GROUP BY ALL
