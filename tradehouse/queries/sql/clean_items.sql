SELECT despacho_cifrado, operacion, destinacion, regimen, oficializacion, cancelacion, anio, mes,
       aduana, cotizacion, medio_transporte, canal, item, pais_origen, pais_destino, uso,
       unidad_medida, cantidad_estadistica, kilo_neto, kilo_bruto, fob_usd, flete_usd, seguro_usd,
       imponible_usd, imponible_gs, ajuste_incluir, ajuste_deducir, posicion, rubro, desc_capitulo,
       desc_partida, desc_posicion, mercaderia, marca_item, acuerdo, derecho, isc, servicio, renta,
       iva, otros, total, file_month
FROM cleaned_bronze_item
