SELECT * EXCLUDE (producto_sk), false AS is_new, producto_sk AS stored_sk FROM prior_dim_producto
UNION ALL
SELECT *, true, NULL FROM result_of_products ANTI JOIN prior_dim_producto USING (posicion_ncm)
