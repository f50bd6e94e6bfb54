-- uses: lineage_layout
SELECT source, target, count(*) AS edge_count,
    s.layer AS source_x, s.y AS source_y, t.layer AS target_x, t.y AS target_y
FROM lineage_edges
JOIN lineage_layout s ON s.dataset = source
JOIN lineage_layout t ON t.dataset = target
GROUP BY ALL
