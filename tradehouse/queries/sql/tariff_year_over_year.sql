WITH either_year AS (
    SELECT true AS is_current, posicion AS posicion_ncm, imponible_usd FROM items
    UNION ALL
    SELECT false, coalesce((
               SELECT min(posicion_ncm) FROM prior_dim_producto WHERE producto_sk = fact.producto_sk
           ), 'ND'), imponible_usd
    FROM prior_fact_item AS fact
)
SELECT posicion_ncm, count(*) FILTER (is_current) AS items,
       count(*) FILTER (NOT is_current) AS prior_items,
       sum(imponible_usd) FILTER (is_current) AS cif_usd,
       sum(imponible_usd) FILTER (NOT is_current) AS prior_cif_usd,
       round(((cif_usd - prior_cif_usd) * 100)::HUGEINT * 100000
             // nullif(prior_cif_usd * 100, 0)::HUGEINT * 0.001, 2) AS change_pct
FROM either_year GROUP BY posicion_ncm
