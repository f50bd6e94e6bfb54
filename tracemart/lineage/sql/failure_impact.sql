-- uses: distances
WITH last_runs AS (
    FROM flat_events
    WHERE given_name IS NOT NULL AND event_type IN ('COMPLETE', 'FAIL')
    QUALIFY place = max(place) OVER (PARTITION BY job_name)
), broken AS (
    SELECT name FROM last_runs, unnest(output_names) written(name) WHERE event_type = 'FAIL' AND name <> '?'
), reached(dataset, hops, cause) AS (
    SELECT name, 0, name FROM broken
    UNION
    SELECT target, hops, source FROM distances WHERE source IN (FROM broken)
)
SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY hops, cause) = 1
