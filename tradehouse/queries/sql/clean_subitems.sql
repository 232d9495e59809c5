SELECT despacho_cifrado, item, numero_subitem, operacion, destinacion, regimen, oficializacion,
       cancelacion, aduana, pais_origen, pais_destino, posicion, unidad_medida, cantidad_subitem,
       precio_unitario, desc_subitem, marca_subitem, acuerdo, file_month
FROM cleaned_bronze_subitem
