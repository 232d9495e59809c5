SELECT coalesce(strftime(fecha, '%Y%m%d')::INTEGER, -1) AS fecha_sk, fecha,
       year(fecha)::SMALLINT AS anio, month(fecha)::SMALLINT AS mes_numero,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(fecha)] AS mes_nombre,
       quarter(fecha)::SMALLINT AS trimestre, ceil(month(fecha) / 6)::SMALLINT AS semestre,
       strftime(fecha, '%Y-%m') AS anio_mes, day(fecha)::SMALLINT AS dia,
       isodow(fecha)::SMALLINT AS dia_semana,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)]
           AS nombre_dia
FROM (SELECT TRY_CAST(clave AS DATE) AS fecha FROM members WHERE dim_name = 'fecha')
