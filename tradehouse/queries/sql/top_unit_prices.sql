SELECT despacho_cifrado, item, numero_subitem, desc_subitem[:50] AS descripcion, precio_unitario
FROM cleaned_bronze_subitem WHERE precio_unitario IS NOT NULL
ORDER BY precio_unitario DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST LIMIT 10
