-- uses: check_results
SELECT * EXCLUDE (table_name) FROM check_results WHERE table_name = 'orders'
