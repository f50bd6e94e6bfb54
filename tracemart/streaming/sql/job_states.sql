-- uses: flat_events
SELECT job_name, event_id, event_type, event_time, len(input_names) AS input_count, len(output_names) AS output_count,
    metrics.row_count AS row_count
FROM flat_events
WHERE event_type IN ('START', 'COMPLETE', 'FAIL')
QUALIFY place = max(place) OVER (PARTITION BY job_name)
