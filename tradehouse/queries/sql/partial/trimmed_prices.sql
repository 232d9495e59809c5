SELECT posicion, count(*) AS items FROM items
WHERE upper(operacion) = 'IMPORTACION' AND imponible_usd > 0 AND kilo_neto > 0 AND posicion <> 'ND'
GROUP BY ALL
