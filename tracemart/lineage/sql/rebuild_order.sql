-- uses: distances
WITH RECURSIVE pairs AS (SELECT DISTINCT source, target FROM named_edges WHERE source <> target),
on_cycle AS (
    SELECT a.source FROM distances a JOIN distances b ON a.source = b.target AND a.target = b.source
    WHERE a.source <> a.target
), datasets AS (
    SELECT dataset,
        (SELECT count(*) FROM pairs WHERE target = dataset) AS parent_count,
        dataset IN (SELECT target FROM distances WHERE source IN (FROM on_cycle)) AS blocked
    FROM (SELECT source AS dataset FROM named_edges UNION SELECT target FROM named_edges)
), paths(dataset, length) AS (
    SELECT dataset, 0::BIGINT FROM datasets WHERE parent_count = 0
    UNION
    SELECT target, length + 1
    FROM paths
    JOIN pairs ON source = paths.dataset
    JOIN datasets ON datasets.dataset = target AND NOT blocked
)
SELECT dataset, parent_count, blocked, max(length) AS wave FROM datasets LEFT JOIN paths USING (dataset) GROUP BY ALL
