SELECT anio_mes, round(COLUMNS('(.*)_usd') * 0.000001, 2) AS "\1_millones", ratio_cif_fob
FROM result_of_cif_against_fob_view ORDER BY anio_mes NULLS LAST
