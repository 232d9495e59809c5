SELECT posicion AS posicion_ncm, rubro, count(*) AS items, sum(imponible_usd) AS cif_usd,
       sum(kilo_neto) AS kilo_neto
FROM items GROUP BY ALL
