-- uses: lineage_integrity
SELECT job_name, count(*) FILTER (NOT ok) AS incomplete_count, count(*) FILTER (ok) AS ok_count,
    count(*) FILTER (input_count = 0) AS no_input_count, count(*) FILTER (output_count = 0) AS no_output_count
FROM lineage_integrity
GROUP BY job_name
HAVING NOT bool_and(ok)
