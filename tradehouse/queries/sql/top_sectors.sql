SELECT rubro, round(sum(imponible_usd) * 0.000001, 2) AS cif_millones, count(*) AS items
FROM items GROUP BY ALL ORDER BY cif_millones DESC NULLS FIRST, rubro NULLS LAST LIMIT 10
