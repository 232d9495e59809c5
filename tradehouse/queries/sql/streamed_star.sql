SELECT posicion AS posicion_ncm, marca_item AS marca, count(*) AS items,
       sum(imponible_usd) AS cif_usd
FROM items GROUP BY ALL
