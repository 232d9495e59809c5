SELECT despacho_cifrado, item, oficializacion AS fecha_oficializacion, items.anio, mes_numero,
       mes_nombre, trimestre, items.anio_mes, operacion,
       upper(operacion) = 'IMPORTACION' AS es_importacion,
       upper(operacion) = 'EXPORTACION' AS es_exportacion,
       destinacion AS cod_destinacion, destinacion_desc, regimen, aduana, pais_origen, pais_destino,
       posicion AS posicion_ncm, rubro, medio_transporte, canal, unidad_medida, acuerdo,
       marca_item AS marca, uso, mercaderia, cantidad_estadistica, imponible_usd AS cif_usd,
       COLUMNS('^(kilo|fob|flete|seguro|imponible_gs|derecho|isc|servicio|renta|iva|otros|total)')
FROM items LEFT JOIN result_of_dates ON fecha = oficializacion
