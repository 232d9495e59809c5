SELECT dim_name, clave, descripcion, false AS is_new, sk AS stored_sk FROM prior_dim_codes
UNION ALL
SELECT dim_name, clave, descripcion, true, NULL
FROM members
ANTI JOIN prior_dim_codes USING (dim_name, clave)
LEFT JOIN result_of_procedures ON dim_name = 'destinacion' AND clave = cod_destinacion
WHERE dim_name NOT IN ('fecha', 'producto', 'marca')
UNION ALL
SELECT 'fecha', fecha::VARCHAR, NULL, true, NULL
FROM result_of_dates ANTI JOIN prior_dim_codes ON dim_name = 'fecha' AND sk = fecha_sk
