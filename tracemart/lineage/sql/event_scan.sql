WITH documents AS (
    SELECT post_id, body::JSON AS document FROM lineage_posts WHERE try(json_type(body)) = 'OBJECT'
), members AS (
    SELECT post_id,
        [if(json_type(m) = 'VARCHAR', m ->> '$', NULL) FOR m IN json_extract(
            document, ['$.eventType', '$.eventTime', '$.run.runId', '$.job.name', '$.run.facets.errorMessage.message']
        )] AS texts,
        [
            array_to_string([if(json_type(entry, '$.name') = 'VARCHAR', entry ->> 'name', '?') FOR entry IN side], ',')
            FOR side IN [json_extract(document, '$.inputs[*]'), json_extract(document, '$.outputs[*]')]
        ] AS names,
        json_extract(document, '$.run.facets.dataQualityMetrics') AS metrics,
        [if(json_type(m) IN ('BIGINT', 'UBIGINT'), try_cast(m AS BIGINT), NULL) FOR m IN json_extract(
            metrics, ['$.rowCount', '$.geTotal', '$.gePassaram']
        )] AS counts
    FROM documents
)
SELECT post_id, texts[1] AS event_type, texts[2] AS event_time, texts[3] AS run_id, texts[4] AS job_name,
    coalesce(names[1], '') AS input_names, coalesce(names[2], '') AS output_names,
    counts[1] AS row_count, counts[2] AS checks_total, counts[3] AS checks_passed,
    if(json_type(metrics, '$.fallback') = 'BOOLEAN', (metrics ->> 'fallback') = 'true', NULL) AS fallback,
    texts[5] AS error_message
FROM members
