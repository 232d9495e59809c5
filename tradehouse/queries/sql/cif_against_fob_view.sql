-- Quotients are cut off in integers one place past the last, since DuckDB divides decimals
-- as doubles.
SELECT *, round((cif_usd * 100)::HUGEINT * 100000 // nullif(fob_usd * 100, 0)::HUGEINT * 0.00001, 4)
           AS ratio_cif_fob
FROM (
    SELECT anio_mes, sum(fob_usd) AS fob_usd, sum(imponible_usd) AS cif_usd,
           sum(flete_usd::DECIMAL(20, 2) + seguro_usd) AS logistica_usd
    FROM items GROUP BY ALL
)
