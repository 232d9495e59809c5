SELECT clave AS operacion, upper(clave) = 'IMPORTACION' AS es_importacion,
       upper(clave) = 'EXPORTACION' AS es_exportacion
FROM members WHERE dim_name = 'operacion'
