SELECT file_path, file_row::INTEGER AS row_no, despacho_cifrado, item, oficializacion, posicion
FROM staged WHERE file_row <= 100
