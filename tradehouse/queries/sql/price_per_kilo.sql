SELECT rubro,
       round((sum(imponible_usd) * 1000000)::HUGEINT // (sum(kilo_neto) * 1000)::HUGEINT * 0.001, 2)
           AS usd_por_kilo
FROM items GROUP BY ALL HAVING sum(kilo_neto) > 1000
ORDER BY usd_por_kilo DESC NULLS FIRST, rubro NULLS LAST LIMIT 10
