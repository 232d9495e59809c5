WITH flows AS (
    SELECT pais_destino AS pais, fob_usd AS sent FROM items WHERE upper(operacion) = 'EXPORTACION'
    UNION ALL BY NAME
    SELECT pais_origen AS pais, fob_usd AS bought FROM items WHERE upper(operacion) = 'IMPORTACION'
)
SELECT pais, coalesce(sum(sent), 0) AS exports_usd, coalesce(sum(bought), 0) AS imports_usd,
       exports_usd - imports_usd AS balance_usd
FROM flows GROUP BY pais
