-- The business key of every member of the twelve dimensions.
SELECT dim_name, cell AS clave
FROM (SELECT DISTINCT * FROM cells) JOIN fact_keys USING (source)
WHERE cell IS NOT NULL AND (nivel = 'item' OR dim_name IN ('fecha', 'pais', 'marca'))
UNION
FROM dimensions
