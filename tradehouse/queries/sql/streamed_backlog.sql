SELECT despacho_cifrado, item, min(oficializacion) AS filed, max(file_month) AS last_file_month,
       (DATE '2025-12-31' - filed)::INTEGER AS days_open
FROM cleaned_bronze_item WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL
GROUP BY despacho_cifrado, item HAVING count(cancelacion) = 0
