SELECT despacho_cifrado, item, canal = 'R' AS is_red
FROM cleaned_bronze_item WHERE canal IN ('V', 'N', 'R') AND oficializacion >= '2025-10-01'
