WITH tables(analysis, column_count, content) AS (
    SELECT 'T1', 2, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_monthly_imports
    UNION ALL SELECT 'T2', 2, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_quarterly_imports
    UNION ALL SELECT 'T3', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_extreme_months
    UNION ALL SELECT 'T4', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_monthly_items
    UNION ALL SELECT 'T5', 1, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_mean_clearance_days
    UNION ALL SELECT 'G1', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_origins
    UNION ALL SELECT 'G2', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_destinations
    UNION ALL SELECT 'G3', 2, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_origin_shares
    UNION ALL SELECT 'G4', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_origins_monthly
    UNION ALL SELECT 'G5', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_average_ticket
    UNION ALL SELECT 'P1', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_tariff_codes
    UNION ALL SELECT 'P2', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_sectors
    UNION ALL SELECT 'P3', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_heaviest_products
    UNION ALL SELECT 'P4', 2, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_price_per_kilo
    UNION ALL SELECT 'P5', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_frequent_products
    UNION ALL SELECT 'O1', 4, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_operation_totals
    UNION ALL SELECT 'O2', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_offices
    UNION ALL SELECT 'O3', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_channel_totals
    UNION ALL SELECT 'O4', 3, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_transport_totals
    UNION ALL SELECT 'O5', 5, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_logistics_cost
    UNION ALL SELECT 'S1', 1, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_subitems_per_item
    UNION ALL SELECT 'S2', 4, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_quantities
    UNION ALL SELECT 'S3', 5, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_unit_prices
    UNION ALL SELECT 'S4', 2, list([UNPACK(COLUMNS(*)::VARCHAR)]) FROM result_of_top_brands
)
SELECT analysis, coalesce(len(content), 0) AS row_count, column_count,
       coalesce(len(flatten(content)) - list_count(flatten(content)), 0) AS null_cells
FROM tables
