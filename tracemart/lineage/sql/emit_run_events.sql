WITH moments AS (
    SELECT *, 'START' AS event_type, started_at AS moment FROM job_runs
    UNION ALL
    SELECT *, if(error_message IS NULL, 'COMPLETE', 'FAIL'), ended_at FROM job_runs WHERE ended_at IS NOT NULL
)
SELECT run_id, event_type, strftime(moment, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_time, job_name,
    coalesce(array_to_string(
        [coalesce(d.namespace, 'shop') || '|' || coalesce(d.name, '?') FOR d IN inputs], ','
    ), '') AS inputs,
    coalesce(array_to_string(
        [coalesce(d.namespace, 'shop') || '|' || coalesce(d.name, '?') FOR d IN outputs], ','
    ), '') AS outputs,
    CASE
        WHEN event_type = 'FAIL' THEN 'errorMessage'
        WHEN event_type = 'COMPLETE' AND json_merge_patch('{}', to_json(metrics)) <> '{}' THEN 'dataQualityMetrics'
    END AS facet,
    if(event_type = 'COMPLETE', metrics.row_count, NULL) AS row_count,
    if(event_type = 'FAIL', error_message, NULL) AS message
FROM moments
