SELECT coalesce(posicion_ncm, 'ND') AS posicion_ncm,
       if(posicion_ncm IS NULL, 'NO DEFINIDO', known.rubro) AS rubro,
       round(sum(cantidad_subitem)) AS cantidad_total, count(*) AS subitems
FROM cleaned_bronze_subitem LEFT JOIN result_of_products AS known ON posicion = posicion_ncm
GROUP BY ALL ORDER BY cantidad_total DESC NULLS FIRST, 1 LIMIT 10
