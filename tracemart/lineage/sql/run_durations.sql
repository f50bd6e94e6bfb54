-- uses: flat_events
WITH timed AS (FROM flat_events WHERE given_name IS NOT NULL AND happened_at IS NOT NULL),
starts AS (SELECT job_name, happened_at, max(event_id) AS event_id FROM timed WHERE event_type = 'START' GROUP BY ALL)
SELECT e.event_id, e.job_name, e.event_type AS outcome, s.event_id AS start_event_id,
    epoch_us(e.happened_at) - epoch_us(s.happened_at) AS duration_us
FROM timed e
ASOF LEFT JOIN starts s ON s.job_name = e.job_name AND s.happened_at <= e.happened_at
WHERE e.event_type IN ('COMPLETE', 'FAIL')
