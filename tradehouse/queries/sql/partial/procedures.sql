SELECT destinacion AS cod_destinacion, destinacion_desc AS descripcion FROM items
UNION SELECT 'ND', 'NO DEFINIDO'
