-- uses: flat_events
WITH last_writes AS (
    SELECT dataset, happened_at, input_names
    FROM flat_events, unnest(output_names) written(dataset)
    WHERE event_type = 'COMPLETE' AND happened_at IS NOT NULL AND dataset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY happened_at DESC, event_id DESC) = 1
)
SELECT w.dataset, w.happened_at AS written_at, count(DISTINCT i.dataset) AS newer_inputs,
    max(i.happened_at) AS newest_input_at
FROM (SELECT *, unnest(input_names) AS input FROM last_writes) w
JOIN last_writes i ON i.dataset = w.input AND i.happened_at > w.happened_at
GROUP BY ALL
