SELECT strftime(oficializacion, '%Y-%m') AS anio_mes, count(*) AS subitems
FROM cleaned_bronze_subitem GROUP BY ALL
