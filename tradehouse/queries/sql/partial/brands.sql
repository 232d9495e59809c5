SELECT clave AS marca FROM members WHERE dim_name = 'marca'
