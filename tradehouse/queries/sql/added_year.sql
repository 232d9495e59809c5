WITH products AS (
    SELECT clave AS known FROM prior_members WHERE dim_name = 'producto'
    UNION SELECT posicion FROM cleaned_bronze_item
), both_years AS (
    SELECT fact_name, left(max(clave) FILTER (key_column = 'fecha_oficializacion_sk'), 7) AS anio_mes,
           max(clave) FILTER (key_column = 'producto_sk') AS posicion_ncm, false AS is_new, amount
    FROM repaired_pointers GROUP BY fact_name, fact_row, amount
    UNION ALL
    SELECT 'fact_item', strftime(oficializacion, '%Y-%m'), coalesce(posicion, 'ND'), true, imponible_usd
    FROM cleaned_bronze_item
    UNION ALL
    SELECT 'fact_subitem', strftime(oficializacion, '%Y-%m'), coalesce(known, 'ND'), true,
           cantidad_subitem
    FROM cleaned_bronze_subitem LEFT JOIN products ON known = posicion
)
SELECT fact_name, anio_mes, posicion_ncm, count(*) FILTER (NOT is_new) AS prior_rows,
       count(*) FILTER (is_new) AS new_rows, sum(amount) AS amount
FROM both_years GROUP BY ALL
