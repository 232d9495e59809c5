SELECT * EXCLUDE (last_file_month) FROM result_of_merged_monthly_totals
