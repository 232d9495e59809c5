SELECT pais_origen, count(*) AS items, sum(imponible_usd) AS cif_usd, sum(fob_usd) AS fob_usd,
       sum(kilo_neto) AS kilo_neto
FROM items WHERE upper(operacion) = 'IMPORTACION' GROUP BY ALL
