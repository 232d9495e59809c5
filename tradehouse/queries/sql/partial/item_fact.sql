SELECT despacho_cifrado, item,
       coalesce(strftime(oficializacion, '%Y%m%d')::INTEGER, -1) AS fecha_oficializacion_sk,
       coalesce(strftime(cancelacion, '%Y%m%d')::INTEGER, -1) AS fecha_cancelacion_sk,
       operacion, destinacion, regimen, aduana, pais_origen, pais_destino, posicion,
       medio_transporte, canal, unidad_medida, acuerdo, marca_item, uso, mercaderia, cotizacion,
       cantidad_estadistica,
       COLUMNS('^(kilo|ajuste|derecho|isc|servicio|renta|iva|otros|total)|_(usd|gs)$')
FROM items
