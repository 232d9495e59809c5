-- Cleaned items with the attributes that the star gives them.
SELECT * REPLACE (
           coalesce(operacion, 'NO DEFINIDO') AS operacion,
           coalesce(destinacion, 'ND') AS destinacion,
           coalesce(regimen, 'NO DEFINIDO') AS regimen,
           coalesce(aduana, 'NO DEFINIDO') AS aduana,
           coalesce(pais_origen, 'NO DEFINIDO') AS pais_origen,
           coalesce(pais_destino, 'NO DEFINIDO') AS pais_destino,
           coalesce(posicion, 'ND') AS posicion,
           coalesce(medio_transporte, 'NO DEFINIDO') AS medio_transporte,
           coalesce(canal, 'ND') AS canal,
           coalesce(unidad_medida, 'NO DEFINIDO') AS unidad_medida,
           coalesce(acuerdo, 'NO DEFINIDO') AS acuerdo,
           coalesce(marca_item, 'NO DEFINIDO') AS marca_item,
           if(posicion <> 'ND', min(rubro) OVER (PARTITION BY posicion), 'NO DEFINIDO') AS rubro,
           year(oficializacion)::SMALLINT AS anio
       ),
       if(destinacion <> 'ND', min(regimen) OVER (PARTITION BY destinacion), 'NO DEFINIDO')
           AS destinacion_desc,
       strftime(oficializacion, '%Y-%m') AS anio_mes
FROM cleaned_bronze_item
