SELECT posicion AS posicion_ncm, rubro, desc_capitulo, desc_partida, desc_posicion
FROM cleaned_bronze_item WHERE posicion <> 'ND'
QUALIFY row_number() OVER (
    PARTITION BY posicion
    ORDER BY rubro NULLS LAST, desc_capitulo NULLS LAST, desc_partida NULLS LAST,
        desc_posicion NULLS LAST
) = 1
UNION ALL SELECT 'ND', 'NO DEFINIDO', NULL, NULL, NULL
