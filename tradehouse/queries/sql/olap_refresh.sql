SELECT 'vw_item' AS object_name, count(*) AS row_count, sum(cif_usd) AS cif_usd
FROM result_of_item_view
UNION ALL SELECT 'vw_evolucion_mensual', count(*), sum(cif_usd) FROM result_of_monthly_trend_view
UNION ALL SELECT 'vw_importaciones_pais', count(*), sum(cif_usd) FROM result_of_import_origins_view
UNION ALL SELECT 'vw_top_productos', count(*), sum(cif_usd) FROM result_of_products_view
UNION ALL SELECT 'vw_aduana_volumen', count(*), sum(cif_usd) FROM result_of_office_volume_view
UNION ALL SELECT 'vw_cif_vs_fob', count(*), sum(cif_usd) FROM result_of_cif_against_fob_view
UNION ALL SELECT 'agg_mensual_operacion', count(*), sum(cif_usd) FROM result_of_operation_aggregate
UNION ALL SELECT 'agg_pais_mensual', count(*), sum(cif_usd) FROM result_of_origin_aggregate
UNION ALL SELECT 'agg_producto', count(*), sum(cif_usd) FROM result_of_product_aggregate
UNION ALL SELECT 'agg_aduana_mensual', count(*), sum(cif_usd) FROM result_of_office_aggregate
