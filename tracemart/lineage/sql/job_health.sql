-- uses: flat_events
SELECT job_name,
    count(*) FILTER (event_type = 'START') AS start_count,
    count(*) FILTER (event_type = 'COMPLETE') AS complete_count,
    count(*) FILTER (event_type = 'FAIL') AS fail_count,
    fail_count / nullif(complete_count + fail_count, 0) AS fail_share,
    count(*) FILTER (event_type = 'COMPLETE' AND metrics.fallback) AS fallback_count,
    coalesce(sum(metrics.checks_total) FILTER (event_type = 'COMPLETE'), 0)::BIGINT AS checks_total,
    coalesce(sum(metrics.checks_passed) FILTER (event_type = 'COMPLETE'), 0)::BIGINT AS checks_passed,
    last(event_type ORDER BY place) FILTER (event_type IN ('COMPLETE', 'FAIL')) AS last_outcome,
    last(error_message ORDER BY place) FILTER (event_type = 'FAIL') AS last_error
FROM flat_events
GROUP BY job_name
