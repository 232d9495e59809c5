WITH files AS (
    SELECT file_path, nivel,
           count(*) FILTER (is_data AND len(fields) > len(header)) AS rows_rejected
    FROM csv_records GROUP BY ALL
)
SELECT file_path, 'stg_' || files.nivel AS table_name, count(file_row) AS rows_loaded,
       rows_rejected, count(file_row) - count(oficializacion) AS rows_undated
FROM files LEFT JOIN staged USING (file_path) GROUP BY ALL
