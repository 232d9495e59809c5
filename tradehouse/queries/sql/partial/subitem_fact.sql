SELECT despacho_cifrado, item, numero_subitem,
       coalesce(strftime(oficializacion, '%Y%m%d')::INTEGER, -1) AS fecha_oficializacion_sk,
       if(operacion IN (SELECT operacion FROM items), operacion, 'NO DEFINIDO') AS operacion,
       if(destinacion IN (SELECT destinacion FROM items), destinacion, 'ND') AS destinacion,
       if(regimen IN (SELECT regimen FROM items), regimen, 'NO DEFINIDO') AS regimen,
       if(aduana IN (SELECT aduana FROM items), aduana, 'NO DEFINIDO') AS aduana,
       coalesce(pais_origen, 'NO DEFINIDO') AS pais_origen,
       coalesce(pais_destino, 'NO DEFINIDO') AS pais_destino,
       if(posicion IN (SELECT posicion FROM items), posicion, 'ND') AS posicion,
       if(unidad_medida IN (SELECT unidad_medida FROM items), unidad_medida, 'NO DEFINIDO')
           AS unidad_medida,
       if(acuerdo IN (SELECT acuerdo FROM items), acuerdo, 'NO DEFINIDO') AS acuerdo,
       coalesce(marca_subitem, 'NO DEFINIDO') AS marca_subitem,
       desc_subitem, cantidad_subitem, precio_unitario
FROM cleaned_bronze_subitem
