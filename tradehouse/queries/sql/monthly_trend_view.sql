SELECT * EXCLUDE (mes_numero, iva) FROM result_of_operation_aggregate
