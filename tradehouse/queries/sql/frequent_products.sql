SELECT posicion AS posicion_ncm, rubro, count(*) AS items
FROM items GROUP BY ALL ORDER BY count(*) DESC, posicion LIMIT 10
