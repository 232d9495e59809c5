-- An analyst's own views on top of the warehouse; later scripts of the same run can use them.

CREATE OR REPLACE TEMPORARY VIEW trade_balance AS
SELECT anio_mes,
       sum(fob_usd) FILTER (WHERE upper(operacion) = 'EXPORTACION') AS exports_usd,
       sum(cif_usd) FILTER (WHERE upper(operacion) = 'IMPORTACION') AS imports_usd
FROM agg_mensual_operacion
GROUP BY anio_mes;

CREATE OR REPLACE TEMPORARY VIEW import_taxes_by_agreement AS
SELECT acuerdo, count(*) AS items, sum(cif_usd) AS cif_usd, sum(total) AS taxes_usd
FROM vw_item
WHERE es_importacion
GROUP BY acuerdo;
