SELECT operacion, count(*) AS items, round(sum(fob_usd) * 0.000001, 2) AS fob_millones,
       round(sum(imponible_usd) * 0.000001, 2) AS cif_millones
FROM items GROUP BY ALL ORDER BY count(*) DESC, operacion
