-- The cleaning rules, for raw rows of either level. Columns of the other level come out null.
WITH both_layouts AS (
    FROM raw_rows
    UNION ALL BY NAME (FROM bronze_item LIMIT 0)
    UNION ALL BY NAME (FROM bronze_subitem LIMIT 0)
    UNION ALL BY NAME (SELECT '' AS file_path, 0::BIGINT AS file_row LIMIT 0)
), stripped AS (
    SELECT COLUMNS('^file_'),
           CASE WHEN COLUMNS(* EXCLUDE (file_month, file_path, file_row)) NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN nullif(nullif(regexp_replace(
               COLUMNS(* EXCLUDE (file_month, file_path, file_row)),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
           ), ''), '\N') END
    FROM both_layouts
), numerals AS (
    SELECT COLUMNS('^(file_|desc_|pais_|marca_|despacho|operacion|destinacion|regimen|mes|aduana)'),
           medio_transporte, canal, uso, unidad_medida, posicion, rubro, mercaderia, acuerdo,
           regexp_extract(COLUMNS('oficializacion|cancelacion'), '^\d\d?/\d\d?/\d{4}$'),
           regexp_extract(
               COLUMNS('^(anio|item|numero_subitem)$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'),
           regexp_extract(replace(replace(COLUMNS(
               '^(cotizacion|cantidad|precio|kilo|ajuste|derecho|isc|servicio|renta|iva|otros|total)|_(usd|gs)$'
           ), '.', ''), ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
    FROM stripped
)
SELECT COLUMNS('^(file_|desc_|pais_|marca_|despacho|operacion|destinacion|regimen|mes|aduana)'),
       medio_transporte, canal, uso, unidad_medida, posicion, rubro, mercaderia, acuerdo,
       try_strptime(replace(COLUMNS('oficializacion|cancelacion'), '/0000', ''), '%d/%m/%Y')::DATE,
       CASE WHEN TRY_CAST(anio AS DOUBLE) % 1 = 0 THEN TRY_CAST(anio::DOUBLE AS SMALLINT) END
           AS anio,
       CASE WHEN TRY_CAST(COLUMNS('^(item|numero_subitem)$') AS DOUBLE) % 1 = 0
            THEN TRY_CAST(COLUMNS('^(item|numero_subitem)$')::DOUBLE AS INTEGER) END,
       TRY_CAST(COLUMNS('^(cotizacion|precio)') AS DECIMAL(18, 4)),
       TRY_CAST(COLUMNS('^(cantidad|kilo)') AS DECIMAL(18, 3)),
       TRY_CAST(COLUMNS('^(ajuste|derecho|isc|servicio|renta|iva|otros|total)|_usd$')
           AS DECIMAL(18, 2)),
       TRY_CAST(imponible_gs AS DECIMAL(20, 2)) AS imponible_gs
FROM numerals
