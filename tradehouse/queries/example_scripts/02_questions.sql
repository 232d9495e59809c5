-- The monthly trade balance.
SELECT anio_mes, exports_usd, imports_usd, nvl(exports_usd, 0) - nvl(imports_usd, 0) AS balance_usd
FROM trade_balance
ORDER BY anio_mes NULLS LAST;

-- What imports pay under each trade agreement.
SELECT * FROM import_taxes_by_agreement ORDER BY cif_usd DESC;

-- Sub-item quantities; they can only be added up within one unit.
SELECT unidad_medida, count(*) AS subitems, sum(cantidad_subitem) AS quantity
FROM fact_subitem JOIN dim_unidad_medida USING (unidad_medida_sk)
GROUP BY unidad_medida
ORDER BY subitems DESC;
