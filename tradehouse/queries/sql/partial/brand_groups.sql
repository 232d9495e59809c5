SELECT cell AS marca, count(*) AS uses
FROM cells WHERE source IN ('marca_item', 'marca_subitem') AND cell <> 'NO DEFINIDO' GROUP BY ALL
