-- uses: lineage_integrity, lineage_layout
SELECT (SELECT count(*) FROM lineage_events) AS event_count,
    count(*) AS complete_count,
    count(*) FILTER (ok) AS ok_count,
    count(*) FILTER (NOT ok) AS incomplete_count,
    (SELECT count(DISTINCT job_name) FROM lineage_edges) AS job_count,
    (SELECT count(*) FROM lineage_layout) AS dataset_count,
    (SELECT count(*) FROM lineage_edges) AS edge_count,
    incomplete_count = 0 AS intact
FROM lineage_integrity
