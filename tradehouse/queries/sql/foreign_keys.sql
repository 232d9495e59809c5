WITH pointers AS (
    SELECT 'fact_item' AS fact_name, key_column, sk, 1 AS counts
    FROM prior_fact_item UNPIVOT INCLUDE NULLS (sk FOR key_column IN (COLUMNS('_sk$')))
    UNION ALL
    SELECT 'fact_subitem', key_column, sk, 1
    FROM prior_fact_subitem UNPIVOT INCLUDE NULLS (sk FOR key_column IN (COLUMNS('_sk$')))
), targets AS (
    SELECT DISTINCT dim_name, sk, true AS resolves FROM prior_members
)
SELECT fact_name, key_column, count(sk) FILTER (resolves IS NULL) AS orphan_rows,
       count(DISTINCT sk) FILTER (resolves IS NULL) AS orphan_keys,
       count(counts) - count(sk) AS null_rows, orphan_rows = 0 AS passed
FROM fact_keys LEFT JOIN pointers USING (fact_name, key_column)
LEFT JOIN targets USING (dim_name, sk)
GROUP BY fact_name, key_column
