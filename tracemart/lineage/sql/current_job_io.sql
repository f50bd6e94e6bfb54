-- uses: listed_datasets
SELECT * FROM listed_datasets
WHERE event_id IN (SELECT arg_max(event_id, place) FROM flat_events WHERE is_full GROUP BY job_name)
