SELECT year(oficializacion)::SMALLINT AS anio, month(oficializacion)::SMALLINT AS mes_numero,
       strftime(oficializacion, '%Y-%m') AS anio_mes,
           coalesce(operacion, 'NO DEFINIDO') AS operacion,
       count(*) AS items, sum(fob_usd) AS fob_usd, sum(imponible_usd) AS cif_usd, sum(iva) AS iva,
       sum(total) AS tributos_total, sum(kilo_neto) AS kilo_neto
FROM staged WHERE nivel = 'item' GROUP BY ALL
