-- Each foreign key of last year's distinct fact rows, with the business key that it means.
WITH old_items AS (
    SELECT row_number() OVER () AS fact_row, imponible_usd AS amount, COLUMNS('_sk$')
    FROM (SELECT DISTINCT * FROM prior_fact_item)
), old_subitems AS (
    SELECT row_number() OVER () AS fact_row, cantidad_subitem AS amount, COLUMNS('_sk$')
    FROM (SELECT DISTINCT * FROM prior_fact_subitem)
), pointers AS (
    SELECT 'fact_item' AS fact_name, fact_row, amount::DECIMAL(28, 3) AS amount, key_column, sk
    FROM old_items UNPIVOT INCLUDE NULLS (sk FOR key_column IN (COLUMNS('_sk$')))
    UNION ALL
    SELECT 'fact_subitem', fact_row, amount, key_column, sk
    FROM old_subitems UNPIVOT INCLUDE NULLS (sk FOR key_column IN (COLUMNS('_sk$')))
), meanings AS (
    SELECT dim_name, sk, min(if(dim_name = 'fecha', TRY_CAST(clave AS DATE)::VARCHAR, clave)) AS meant
    FROM prior_members WHERE sk <> -1 GROUP BY ALL
)
SELECT fact_name, fact_row, amount, key_column, coalesce(meant, unknown) AS clave
FROM pointers JOIN fact_keys USING (fact_name, key_column) JOIN dimensions USING (dim_name)
LEFT JOIN meanings USING (dim_name, sk)
