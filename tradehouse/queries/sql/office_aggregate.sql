SELECT aduana, anio_mes, count(*) AS items, sum(imponible_usd) AS cif_usd,
       sum(kilo_bruto) AS kilo_bruto
FROM items GROUP BY ALL
