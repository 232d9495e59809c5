SELECT canal, count(*) AS items, round(sum(imponible_usd) * 0.000001, 2) AS cif_millones
FROM items GROUP BY ALL ORDER BY count(*) DESC, canal
