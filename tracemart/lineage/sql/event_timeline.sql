-- uses: flat_events
SELECT event_id, place AS oldest_first, row_number() OVER (ORDER BY place DESC) AS newest_first,
    event_time, event_type, job_name
FROM flat_events
