SELECT posicion, coalesce(unidad_medida, 'NO DEFINIDO') AS unidad_medida, count(*) AS subitems,
       min(precio_unitario) AS min_price, max(precio_unitario) AS max_price
FROM cleaned_bronze_subitem WHERE precio_unitario > 0 AND posicion <> 'ND' GROUP BY ALL
