SELECT despacho_cifrado, item, cancelacion - oficializacion AS actual_days
FROM cleaned_bronze_item WHERE cancelacion >= oficializacion AND oficializacion >= '2025-10-01'
