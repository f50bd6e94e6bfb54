-- uses: distances
WITH last_writes AS (
    SELECT name, metrics
    FROM flat_events, unnest(output_names) written(name)
    WHERE event_type = 'COMPLETE' AND name <> '?'
    QUALIFY place = max(place) OVER (PARTITION BY name)
), doubtful AS (
    SELECT name FROM last_writes WHERE metrics.fallback OR metrics.checks_passed < metrics.checks_total
), reached(dataset, hops, cause) AS (
    SELECT name, 0, name FROM doubtful
    UNION
    SELECT target, hops, source FROM distances WHERE source IN (FROM doubtful)
)
SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY hops, cause) = 1
