-- uses: event_scan
WITH accepted_posts AS (
    SELECT post_id, coalesce(job_name, '?') AS job_name, coalesce(event_type, '?') AS event_type,
        coalesce(try(json_array_length(body, '$.inputs')), 0)::BIGINT AS input_count,
        coalesce(try(json_array_length(body, '$.outputs')), 0)::BIGINT AS output_count
    FROM event_scan
    JOIN lineage_posts USING (post_id)
)
SELECT post_id, event_type IS NOT NULL AS accepted, job_name, event_type, input_count, output_count,
    event_type = 'COMPLETE' AND least(input_count, output_count) = 0 AS incomplete
FROM lineage_posts
LEFT JOIN accepted_posts USING (post_id)
