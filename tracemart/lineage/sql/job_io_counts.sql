-- uses: lineage_integrity
SELECT job_name, count(*) AS complete_count, unnest(['input', 'output']) AS side,
    unnest([sum(input_count), sum(output_count)])::BIGINT AS entry_count
FROM lineage_integrity
GROUP BY job_name
