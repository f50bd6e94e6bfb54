-- uses: flat_events
SELECT event_id, job_name, len(input_names) AS input_count, len(output_names) AS output_count, is_full AS ok
FROM flat_events
WHERE event_type = 'COMPLETE'
