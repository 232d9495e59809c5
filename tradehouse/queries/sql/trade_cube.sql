SELECT grouping(anio_mes, operacion, pais_origen, rubro)::INTEGER AS rolled_up,
       anio_mes, operacion, pais_origen, rubro, count(*) AS items, sum(imponible_usd) AS cif_usd,
       sum(fob_usd) AS fob_usd, sum(total) AS tributos_total
FROM items GROUP BY CUBE (anio_mes, operacion, pais_origen, rubro) HAVING count(*) > 0
