SELECT fact_name, key_column, clave, count(*) AS row_count, sum(amount) AS amount
FROM repaired_pointers GROUP BY ALL
