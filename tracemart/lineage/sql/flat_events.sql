SELECT event_id, received_at, event_type, event_time,
    row_number() OVER (ORDER BY coalesce(event_time, ''), event_id) AS place,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?\+00:00')
        AND event_time >= '0001' THEN try_cast(split_part(event_time, '+', 1) AS TIMESTAMP) END AS happened_at,
    job.name AS given_name,
    coalesce(job.name, '?') AS job_name,
    coalesce([entry.name FOR entry IN inputs], []) AS input_names,
    coalesce([entry.name FOR entry IN outputs], []) AS output_names,
    coalesce(event_type = 'COMPLETE' AND len(inputs) > 0 AND len(outputs) > 0, false) AS is_full,
    run.facets.metrics AS metrics,
    run.facets.error_message AS error_message
FROM lineage_events
