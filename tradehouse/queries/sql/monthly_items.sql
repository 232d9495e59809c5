SELECT anio_mes, operacion, count(*) AS items FROM items WHERE anio = 2025 GROUP BY ALL ORDER BY ALL
