-- The kept records of both levels, bound by header name; file_row is their place among the kept.
WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY record_no) AS file_row
    FROM csv_records WHERE is_data AND len(fields) <= len(header)
), cells AS (
    SELECT file_path, file_row, column_name,
           nullif(fields[list_position(header, header_name)], '') AS cell
    FROM kept JOIN csv_headers USING (nivel)
)
PIVOT cells ON column_name IN (
    despacho_cifrado, operacion, destinacion, regimen, oficializacion, cancelacion, anio, mes,
    aduana, cotizacion, medio_transporte, canal, item, pais_origen, pais_destino, uso,
    unidad_medida, cantidad_estadistica, kilo_neto, kilo_bruto, fob_usd, flete_usd, seguro_usd,
    imponible_usd, imponible_gs, ajuste_incluir, ajuste_deducir, posicion, rubro, desc_capitulo,
    desc_partida, desc_posicion, mercaderia, marca_item, acuerdo, derecho, isc, servicio, renta,
    iva, otros, total, numero_subitem, cantidad_subitem, precio_unitario, desc_subitem,
    marca_subitem
) USING any_value(cell) GROUP BY file_path, file_row
