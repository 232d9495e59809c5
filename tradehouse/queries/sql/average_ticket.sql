SELECT pais_origen, items, round((cif_usd * 1000)::HUGEINT // items * 0.001, 2) AS cif_promedio_item
FROM result_of_import_origins_view WHERE items >= 1000
ORDER BY cif_promedio_item DESC NULLS FIRST, pais_origen LIMIT 10
