SELECT round(sum(span) * 100 // count(span) * 0.01, 1) AS dias_promedio
FROM (SELECT cancelacion - oficializacion AS span FROM items)
