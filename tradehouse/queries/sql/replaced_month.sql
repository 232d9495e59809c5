WITH reissued AS (
    SELECT DISTINCT file_path, nivel FROM csv_records WHERE regexp_matches(file_path, 'MARZO[^/]*$')
), landed AS (
    SELECT *, 'item' AS nivel FROM cleaned_bronze_item
    UNION ALL BY NAME SELECT *, 'subitem' AS nivel FROM cleaned_bronze_subitem
), current AS (
    SELECT nivel, strftime(oficializacion, '%Y-%m') AS anio_mes,
           coalesce(operacion, 'NO DEFINIDO') AS operation, coalesce(aduana, 'NO DEFINIDO') AS office,
           coalesce(pais_origen, 'NO DEFINIDO') AS origin, coalesce(posicion, 'ND') AS product,
           if(nivel = 'item', imponible_usd::DECIMAL(28, 3), cantidad_subitem) AS amount
    FROM (
        FROM landed WHERE file_month <> 3 OR nivel NOT IN (SELECT nivel FROM reissued)
        UNION ALL BY NAME FROM staged SEMI JOIN reissued USING (file_path)
    )
), current_items AS (
    FROM current WHERE nivel = 'item'
)
SELECT 'fact_' || nivel AS table_name, anio_mes, count(*) AS row_count, sum(amount) AS amount
FROM current GROUP BY ALL
UNION ALL SELECT 'agg_mensual_operacion', anio_mes, count(DISTINCT operation), sum(amount)
FROM current_items GROUP BY anio_mes
UNION ALL SELECT 'agg_pais_mensual', anio_mes, count(DISTINCT (origin, operation)), sum(amount)
FROM current_items GROUP BY anio_mes
UNION ALL SELECT 'agg_aduana_mensual', anio_mes, count(DISTINCT office), sum(amount)
FROM current_items GROUP BY anio_mes
UNION ALL SELECT 'agg_producto', NULL, count(DISTINCT product), sum(amount)
FROM current_items GROUP BY nivel
