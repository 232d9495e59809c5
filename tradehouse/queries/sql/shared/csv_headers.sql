-- The header name that binds each column, per level.
SELECT nivel, column_name, CASE column_name
           WHEN 'anio' THEN 'AÑO'
           WHEN 'pais_destino' THEN 'PAIS PROCEDENCIA/DESTINO'
           WHEN 'unidad_medida' THEN 'UNIDAD MEDIDA ESTADISTICA'
           WHEN 'precio_unitario' THEN 'PRECION UNITARIO SUBITEM'
           ELSE upper(replace(replace(replace(column_name, '_usd', '_dolar'), 'ajuste', 'ajuste_a'),
               '_', ' '))
       END AS header_name
FROM (
    SELECT 'item' AS nivel, column_name FROM (DESCRIBE bronze_item)
    UNION ALL SELECT 'subitem', column_name FROM (DESCRIBE bronze_subitem)
)
WHERE column_name <> 'file_month'
