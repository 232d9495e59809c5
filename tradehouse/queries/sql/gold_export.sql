WITH tables(table_name, column_count, content) AS (
    SELECT 'dim_fecha', 11, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_dates
    UNION ALL SELECT 'dim_operacion', 4, list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM result_of_operations
    UNION ALL SELECT 'dim_destinacion', 3, list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM result_of_procedures
    UNION ALL SELECT 'dim_pais', 2, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_countries
    UNION ALL SELECT 'dim_producto', 6, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_products
    UNION ALL SELECT 'dim_marca', 2, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_brands
    UNION ALL SELECT 'agg_mensual_operacion', 10, list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM result_of_operation_aggregate
    UNION ALL SELECT 'agg_pais_mensual', 6, list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM result_of_origin_aggregate
    UNION ALL SELECT 'agg_producto', 5, list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM result_of_product_aggregate
    UNION ALL SELECT 'agg_aduana_mensual', 5, list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM result_of_office_aggregate
    UNION ALL SELECT 'dim_' || dim_name, 2, list([clave])
    FROM result_of_code_lists GROUP BY dim_name
)
SELECT table_name, coalesce(len(content), 0) AS row_count, column_count,
       coalesce(len(flatten(content)) - list_count(flatten(content)), 0) AS null_cells
FROM tables
