SELECT posicion_ncm, rubro, round(cif_usd * 0.000001, 2) AS cif_millones
FROM result_of_product_aggregate ORDER BY cif_usd DESC NULLS FIRST, posicion_ncm LIMIT 10
