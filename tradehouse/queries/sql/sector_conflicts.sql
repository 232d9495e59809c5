WITH votes AS (
    SELECT posicion, rubro AS sector, count(*) AS uses
    FROM cleaned_bronze_item WHERE posicion <> 'ND' AND rubro IS NOT NULL GROUP BY ALL
)
SELECT posicion AS posicion_ncm, count(*) AS sectors,
       min(sector) AS rubro, first(uses ORDER BY sector) AS rubro_items,
       first(sector ORDER BY uses DESC, sector) AS usual_rubro, max(uses) AS usual_items,
       rubro_items < usual_items AS is_outvoted
FROM votes GROUP BY posicion HAVING count(*) > 1
