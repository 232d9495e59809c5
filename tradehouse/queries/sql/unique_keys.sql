WITH checks AS (
    SELECT unnest(['fact_item', 'fact_subitem']) AS table_name, 'primary' AS key_kind
    UNION ALL SELECT 'dim_' || dim_name, 'primary' FROM dimensions
    UNION ALL SELECT 'dim_' || dim_name, 'business' FROM dimensions WHERE dim_name <> 'fecha'
), held AS (
    SELECT *, count(*) AS holders FROM (
        SELECT 'fact_item' AS table_name, 'primary' AS key_kind, item_sk::VARCHAR AS key
        FROM prior_fact_item
        UNION ALL SELECT 'fact_subitem', 'primary', subitem_sk FROM prior_fact_subitem
        UNION ALL SELECT 'dim_' || dim_name, 'primary', sk FROM prior_members
        UNION ALL SELECT 'dim_' || dim_name, 'business', clave FROM prior_members
    ) GROUP BY ALL
)
SELECT table_name, key_kind, count(key) FILTER (holders > 1) AS repeated_values,
       coalesce(sum(holders - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS surplus_rows,
       coalesce(sum(holders) FILTER (key IS NULL), 0)::BIGINT AS null_rows,
       repeated_values = 0 AND (key_kind = 'business' OR null_rows = 0) AS passed
FROM checks LEFT JOIN held USING (table_name, key_kind) GROUP BY table_name, key_kind
