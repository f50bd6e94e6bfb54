-- uses: flat_events
WITH sides AS (
    SELECT job_name, event_id, unnest(['input', 'output']) AS side, unnest([input_names, output_names]) AS names
    FROM flat_events
)
SELECT job_name, side, position, event_id, coalesce(name, '?') AS dataset, string_split(dataset, '/')[-1] AS label
FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS position FROM sides)
