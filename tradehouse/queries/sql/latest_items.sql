SELECT despacho_cifrado, item, file_month, cancelacion, imponible_usd,
       min(file_month) OVER (PARTITION BY despacho_cifrado, item) AS first_file_month
FROM cleaned_bronze_item
WHERE despacho_cifrado IS NOT NULL AND item IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY despacho_cifrado, item
    ORDER BY file_month DESC, cancelacion DESC NULLS LAST, imponible_usd DESC NULLS LAST
) = 1
