SELECT medio_transporte, count(*) AS items,
       round(sum(kilo_bruto) * 0.000001, 1) AS kilo_bruto_millones
FROM items GROUP BY ALL ORDER BY count(*) DESC, medio_transporte
