-- Control totals of the full rebuild and of the trial on January's first 5000 rows per file.
WITH loaded AS (
    SELECT 'full' AS run, * FROM staged
    UNION ALL
    SELECT 'trial', *
    FROM staged WHERE regexp_matches(file_path, 'ENERO[^/]*$') AND file_row <= 5000
), mentions AS (
    SELECT run, unnest([
        {'table_name': 'dim_fecha', 'clave': oficializacion::VARCHAR},
        ('dim_fecha', cancelacion::VARCHAR),
        ('dim_pais', pais_origen), ('dim_pais', pais_destino),
        ('dim_marca', coalesce(marca_item, marca_subitem))
    ], recursive := true) FROM loaded
    UNION
    SELECT run, unnest([
        {'table_name': 'dim_operacion', 'clave': operacion}, ('dim_destinacion', destinacion),
        ('dim_regimen', regimen), ('dim_aduana', aduana), ('dim_producto', posicion),
        ('dim_medio_transporte', medio_transporte), ('dim_canal', canal),
        ('dim_unidad_medida', unidad_medida), ('dim_acuerdo', acuerdo)
    ], recursive := true) FROM loaded WHERE nivel = 'item'
), stored AS (
    SELECT run, unnest(['stg_' || nivel, 'fact_' || nivel]) AS table_name, 1 AS counts,
           if(nivel = 'item', imponible_usd::DECIMAL(19, 3), cantidad_subitem) AS amount
    FROM loaded
    UNION ALL
    SELECT run, table_name, 1, NULL FROM mentions JOIN dimensions ON table_name = 'dim_' || dim_name
    WHERE clave IS NOT NULL AND clave IS DISTINCT FROM unknown
    UNION ALL
    SELECT unnest(['full', 'trial']), 'dim_' || dim_name, 1, NULL FROM dimensions
    UNION ALL
    SELECT unnest(['full', 'trial']), name, 0, NULL
    FROM unnest(['stg_item', 'stg_subitem', 'fact_item', 'fact_subitem']) AS tables(name)
)
SELECT run, table_name, sum(counts)::BIGINT AS row_count, sum(amount) AS amount
FROM stored GROUP BY ALL
