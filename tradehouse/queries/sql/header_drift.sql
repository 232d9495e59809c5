WITH files AS (
    FROM csv_records WHERE record_no = 1
), found AS (
    SELECT file_path, unnest(header) AS header_name FROM files
), expected AS (
    SELECT file_path, header_name FROM files JOIN csv_headers USING (nivel)
)
SELECT *, 'missing' AS issue FROM (FROM expected EXCEPT FROM found)
UNION ALL
SELECT *, 'unmapped' FROM (FROM found EXCEPT FROM expected)
