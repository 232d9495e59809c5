SELECT clave AS pais FROM members WHERE dim_name = 'pais'
