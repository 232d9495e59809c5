FROM result_of_full_rebuild
