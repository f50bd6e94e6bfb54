-- uses: lineage_edges
SELECT source, job_name, target, count(DISTINCT event_id) AS event_count,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM lineage_edges
JOIN lineage_events USING (event_id)
GROUP BY ALL
