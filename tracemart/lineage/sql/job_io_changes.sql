-- uses: flat_events
WITH sides AS (
    SELECT event_id, job_name, place, unnest(['input', 'output']) AS side,
        unnest([list_distinct(input_names), list_distinct(output_names)]) AS names
    FROM flat_events
    WHERE is_full AND given_name IS NOT NULL
), steps AS (
    SELECT *, lag(event_id) OVER history AS previous_event_id, lag(names) OVER history AS previous_names
    FROM sides
    WINDOW history AS (PARTITION BY job_name, side ORDER BY place)
)
SELECT event_id, side, dataset, job_name, previous_event_id, if(dataset IN names, 'added', 'removed') AS change
FROM steps, unnest(names || previous_names) mentioned(dataset)
WHERE previous_event_id IS NOT NULL AND (dataset IN names) <> (dataset IN previous_names)
