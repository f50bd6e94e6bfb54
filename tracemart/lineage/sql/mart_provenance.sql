-- uses: flat_events
WITH RECURSIVE runs AS (
    SELECT * FROM flat_events
    WHERE event_type = 'COMPLETE' AND len([name FOR name IN input_names IF name LIKE '%/*']) = 0
), writes AS (
    FROM (SELECT place, unnest(output_names) AS dataset FROM runs) WHERE dataset != '?'
), rests_on AS (
    SELECT reads.place AS later, max(writes.place) AS earlier
    FROM (SELECT place, unnest(input_names) AS dataset FROM runs) reads
    JOIN writes ON writes.dataset = reads.dataset AND writes.place < reads.place
    GROUP BY reads.place, reads.dataset
), reached(mart, place, hops) AS (
    SELECT dataset, max(place), 0::BIGINT
    FROM writes
    WHERE contains(dataset, '/mart_') AND NOT regexp_matches(dataset, 'file://|/raw_|/validated_|/stg_|/fact_')
    GROUP BY dataset
    UNION SELECT mart, earlier, hops + 1 FROM reached JOIN rests_on ON later = place
)
SELECT mart, event_id, job_name, event_time, metrics.row_count AS row_count, min(hops) AS hops
FROM reached JOIN runs USING (place)
GROUP BY ALL
