SELECT pais_destino, round(sum(fob_usd) * 0.000001, 2) AS fob_millones, count(*) AS items
FROM items WHERE upper(operacion) = 'EXPORTACION' GROUP BY ALL
ORDER BY fob_millones DESC NULLS FIRST, pais_destino LIMIT 10
