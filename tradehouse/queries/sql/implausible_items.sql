WITH outcomes AS (
    SELECT file_month,
           abs(imponible_usd::DECIMAL(24, 2) - fob_usd - flete_usd - seguro_usd - ajuste_incluir
               + ajuste_deducir) <= 0.05 AS cif_adds_up,
           abs(total::DECIMAL(24, 2) - derecho - isc - servicio - renta - iva - otros) <= 0.05
               AS taxes_add_up,
           abs(imponible_gs - imponible_usd::DECIMAL(20, 2) * cotizacion) * 20 <= abs(cotizacion)
               AS local_value_follows_rate,
           kilo_neto <= kilo_bruto AS net_within_gross,
           least(fob_usd::DECIMAL(24, 3), imponible_usd, total, kilo_neto, kilo_bruto) >= 0
               AS nothing_negative,
           cancelacion >= oficializacion AS closed_after_filing,
           anio = year(oficializacion) AS year_is_filing_year,
           upper(mes) = ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO',
                         'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'][month(oficializacion)]
               AS month_is_filing_month
    FROM cleaned_bronze_item
)
SELECT file_month, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed
FROM outcomes UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (file_month))))
GROUP BY ALL
