-- uses: flat_events
SELECT event_id, coalesce(i.name, '?') AS source, job_name, coalesce(o.name, '?') AS target
FROM flat_events, unnest(input_names) i(name), unnest(output_names) o(name)
WHERE is_full
