FROM members
WHERE dim_name IN ('regimen', 'aduana', 'medio_transporte', 'canal', 'unidad_medida', 'acuerdo')
