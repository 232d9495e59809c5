SELECT marca_subitem AS marca, count(*) AS subitems
FROM cleaned_bronze_subitem WHERE marca_subitem <> 'NO DEFINIDO' GROUP BY ALL
ORDER BY subitems DESC, marca LIMIT 10
