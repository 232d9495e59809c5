-- Every row of last year's twelve dimensions.
SELECT dim_name, sk, clave FROM prior_dim_codes WHERE dim_name NOT IN ('producto', 'marca')
UNION ALL SELECT 'producto', producto_sk, posicion_ncm FROM prior_dim_producto
UNION ALL SELECT 'marca', marca_sk, marca FROM prior_dim_marca
