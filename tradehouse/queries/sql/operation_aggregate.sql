SELECT anio, month(oficializacion)::SMALLINT AS mes_numero, anio_mes, operacion, count(*) AS items,
       sum(fob_usd) AS fob_usd, sum(imponible_usd) AS cif_usd, sum(iva) AS iva,
       sum(total) AS tributos_total, sum(kilo_neto) AS kilo_neto
FROM items GROUP BY ALL
