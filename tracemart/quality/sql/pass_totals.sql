-- uses: check_results
SELECT count(*) AS checks_total, count(*) FILTER (passed) AS checks_passed, bool_and(passed) AS all_passed
FROM check_results
