-- The 25 foreign keys with the cleaned column and the dimension that each stands for.
SELECT fact_name, column_name AS key_column,
       regexp_replace(column_name, '(_oficializacion|_cancelacion|_origen|_destino|_subitem)?_sk$',
       '')
           AS dim_name,
       CASE column_name WHEN 'producto_sk' THEN 'posicion' WHEN 'marca_sk' THEN 'marca_item'
            ELSE regexp_replace(column_name, '^fecha_|_sk$', '', 'g') END AS source
FROM (
    SELECT 'fact_item' AS fact_name, column_name FROM (DESCRIBE prior_fact_item)
    UNION ALL SELECT 'fact_subitem', column_name FROM (DESCRIBE prior_fact_subitem)
)
WHERE suffix(column_name, '_sk') AND column_name NOT IN ('item_sk', 'subitem_sk')
