FROM result_of_product_aggregate
