-- The twelve dimensions and the business keys of their unknown members.
SELECT dim_name, CASE WHEN dim_name IN ('destinacion', 'producto', 'canal') THEN 'ND'
                      WHEN dim_name <> 'fecha' THEN 'NO DEFINIDO' END AS unknown
FROM unnest([
    'fecha', 'operacion', 'destinacion', 'regimen', 'aduana', 'pais',
    'producto', 'medio_transporte', 'canal', 'unidad_medida', 'acuerdo', 'marca'
]) AS names(dim_name)
