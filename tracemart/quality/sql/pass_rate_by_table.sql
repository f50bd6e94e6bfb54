-- uses: check_results
SELECT table_name, count(*) AS checks_total, count(*) FILTER (passed) AS checks_passed,
    round_even(1000 * checks_passed / checks_total, 0) / 10 AS pass_pct
FROM check_results
GROUP BY table_name
