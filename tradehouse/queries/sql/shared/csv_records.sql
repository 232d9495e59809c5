-- Every record of the monthly files, split into fields. Each invalid byte becomes U+FFFD.
WITH lines AS (
    SELECT file_path,
           row_number() OVER (PARTITION BY file_path ORDER BY record_id) AS record_no,
           coalesce(try(decode(raw_bytes)), decode(unhex(array_to_string([
               if(length(sequence) = 2 AND sequence >= '80', 'EFBFBD', sequence)
               FOR sequence IN regexp_extract_all(
                   hex(raw_bytes), '(?:C[2-F]|D.)[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}|..')
           ], '')))) AS line
    FROM bronze_csv
    WHERE regexp_matches(file_path, '(^|/)2025_(ENERO|FEBRERO|MARZO|ABRIL|MAYO|JUNIO|JULIO|AGOSTO|'
                                 || 'SEPTIEMBRE|OCTUBRE|NOVIEMBRE|DICIEMBRE)(_Nivel_Item)?\.csv$')
), split AS (
    SELECT file_path, record_no,
           regexp_replace(if(record_no = 1, ltrim(line, chr(65279)), line), '\r?\n$', '') AS record,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
)
SELECT split.*,
       if(file_path LIKE '%Item.csv', 'item', 'subitem') AS nivel,
       [regexp_replace(name, '^[\pZ\s]+|[\pZ\s]+$', '', 'g') FOR name IN first.fields] AS header,
       split.record_no > 1 AND split.record <> '' AS is_data
FROM split JOIN (FROM split WHERE record_no = 1) AS first USING (file_path)
