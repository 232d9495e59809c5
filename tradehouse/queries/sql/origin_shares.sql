SELECT pais_origen,
       round(cents * 100000 // nullif(sum(cents) OVER (), 0) * 0.001, 2) AS participacion_pct
FROM (SELECT pais_origen, (cif_usd * 100)::HUGEINT AS cents FROM result_of_import_origins_view)
ORDER BY cents DESC NULLS FIRST, pais_origen LIMIT 10
