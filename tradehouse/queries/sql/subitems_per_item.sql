SELECT round(sum(subitems) * 1000 // count(*) * 0.001, 2) AS subitems_por_item
FROM (SELECT despacho_cifrado, item, count(*) AS subitems FROM cleaned_bronze_subitem GROUP BY ALL)
