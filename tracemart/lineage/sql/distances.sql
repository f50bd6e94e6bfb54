-- uses: named_edges
-- The fewest edges, at least one, from every dataset to every dataset that it reaches.
WITH RECURSIVE pairs AS (SELECT DISTINCT source, target FROM named_edges),
walk(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1::BIGINT FROM pairs
    UNION ALL
    SELECT DISTINCT walk.source, pairs.target, walk.hops + 1
    FROM walk
    JOIN pairs ON pairs.source = walk.target
    ANTI JOIN recurring.walk known ON known.source = walk.source AND known.target = pairs.target
)
SELECT * FROM walk
