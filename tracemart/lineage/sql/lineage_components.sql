-- uses: named_edges
WITH RECURSIVE links AS (SELECT source, target FROM named_edges UNION SELECT target, source FROM named_edges),
labels(dataset, component) USING KEY (dataset) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT links.target, min(labels.component)
    FROM labels
    JOIN links ON links.source = labels.dataset
    JOIN recurring.labels held ON held.dataset = links.target AND labels.component < held.component
    GROUP BY links.target
)
SELECT dataset, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
