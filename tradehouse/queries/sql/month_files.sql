WITH months AS (
    SELECT DISTINCT regexp_replace(file_path, '[^/]*$', '') AS folder,
           unnest(['ENERO', 'AGOSTO', 'NOVIEMBRE']) AS mes
    FROM bronze_csv
), expected AS (
    SELECT folder || '2025_' || mes || unnest(['_Nivel_Item.csv', '.csv']) AS file_path, mes,
           unnest(['item', 'subitem']) AS nivel
    FROM months
)
SELECT file_path, mes, expected.nivel, count(record_no) > 0 AS present,
       count(*) FILTER (is_data AND len(fields) <= len(header)) AS row_count
FROM expected LEFT JOIN csv_records USING (file_path) GROUP BY ALL
