-- uses: flat_events
SELECT *, row_count - previous_count AS row_change, row_change / nullif(previous_count, 0) AS change_share
FROM (
    SELECT event_id, job_name, metrics.row_count AS row_count,
        lag(metrics.row_count) OVER (PARTITION BY job_name ORDER BY place) AS previous_count
    FROM flat_events
    WHERE event_type = 'COMPLETE' AND given_name IS NOT NULL AND metrics.row_count IS NOT NULL
)
