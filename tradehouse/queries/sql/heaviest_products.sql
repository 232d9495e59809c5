SELECT posicion_ncm, rubro, round(kilo_neto * 0.001, 1) AS toneladas
FROM result_of_product_aggregate ORDER BY kilo_neto DESC NULLS FIRST, posicion_ncm LIMIT 10
