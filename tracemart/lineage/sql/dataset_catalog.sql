-- uses: event_scan
WITH sides AS (
    SELECT post_id, job_name, event_time, row_count, unnest([false, true]) AS is_write,
        unnest([json_extract(body, '$.inputs[*]'), json_extract(body, '$.outputs[*]')]) AS entries
    FROM event_scan JOIN lineage_posts USING (post_id)
    WHERE event_type = 'COMPLETE'
), mentions AS (
    SELECT *, unnest(list_distinct([entry ->> 'name' FOR entry IN entries IF json_type(entry, '$.name') = 'VARCHAR']))
        AS dataset
    FROM sides
), totals AS (
    SELECT dataset, coalesce(list_position(
            [contains(dataset, part) FOR part IN ['file://', '/raw_', '/validated_', '/stg_', '/fact_', '/mart_']], true
        ) - 1, 1)::BIGINT AS layer,
        count(*) FILTER (is_write) AS write_count, count(*) FILTER (NOT is_write) AS read_count,
        count(DISTINCT coalesce(job_name, '?')) FILTER (is_write) AS writer_count,
        count(DISTINCT coalesce(job_name, '?')) FILTER (NOT is_write) AS reader_count,
        last(
            {last_job: coalesce(job_name, '?'), last_event_time: event_time, last_row_count: row_count}
            ORDER BY coalesce(event_time, ''), post_id
        ) FILTER (is_write) AS last_write
    FROM mentions
    WHERE dataset != '?'
    GROUP BY dataset
)
SELECT * EXCLUDE (last_write), last_write.* FROM totals
