-- uses: flat_events
SELECT happened_at::DATE AS event_day,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'START') AS start_count,
    count(*) FILTER (event_type = 'COMPLETE') AS complete_count,
    count(*) FILTER (event_type = 'FAIL') AS fail_count,
    count(*) FILTER (event_type = 'COMPLETE' AND NOT is_full) AS incomplete_count,
    count(*) FILTER (received_at::DATE > happened_at::DATE) AS late_count
FROM flat_events
WHERE happened_at IS NOT NULL
GROUP BY event_day
