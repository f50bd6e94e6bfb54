-- uses: named_edges
SELECT target AS dataset, count(DISTINCT job_name) AS writer_count, count(DISTINCT event_id) AS write_count,
    max(received_at) AS last_received_at
FROM named_edges
JOIN lineage_events USING (event_id)
WHERE target NOT IN (SELECT source FROM named_edges WHERE source <> target)
GROUP BY target
