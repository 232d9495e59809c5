SELECT anio_mes, aduana, operacion, count(*) AS items, sum(imponible_usd) AS cif_usd,
       sum(total) AS tributos_total
FROM items GROUP BY ALL
