SELECT 'fact_' || nivel AS fact_name, strftime(oficializacion, '%Y-%m') AS anio_mes,
       count(*) AS row_count, count(*) AS distinct_keys,
       sum(if(nivel = 'item', imponible_usd::DECIMAL(19, 3), cantidad_subitem)) AS amount
FROM staged GROUP BY ALL
