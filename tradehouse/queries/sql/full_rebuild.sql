SELECT * EXCLUDE (run) FROM rebuild_totals WHERE run = 'full'
