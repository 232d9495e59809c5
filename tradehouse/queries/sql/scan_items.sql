SELECT * EXCLUDE (file_row, numero_subitem, cantidad_subitem, precio_unitario, desc_subitem,
       marca_subitem)
FROM csv_rows WHERE file_path LIKE '%Item.csv'
