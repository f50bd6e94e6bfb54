-- uses: check_results
SELECT table_name, column_name, expectation, unexpected_count FROM check_results WHERE NOT passed
