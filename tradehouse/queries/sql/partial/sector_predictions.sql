SELECT despacho_cifrado, item, rubro
FROM cleaned_bronze_item WHERE mercaderia IS NOT NULL AND oficializacion >= '2025-10-01'
