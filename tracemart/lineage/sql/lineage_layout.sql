-- uses: lineage_edges
WITH layered AS (
    SELECT dataset, coalesce(list_position(
        [contains(dataset, marker) FOR marker IN ['file://', '/raw_', '/validated_', '/stg_', '/fact_', '/mart_']], true
    ) - 1, 1)::BIGINT AS layer
    FROM (SELECT source AS dataset FROM lineage_edges UNION SELECT target FROM lineage_edges)
)
SELECT dataset, string_split(dataset, '/')[-1] AS label, layer,
    row_number() OVER (PARTITION BY layer ORDER BY dataset) - 1 - count(*) OVER (PARTITION BY layer) / 2 AS y
FROM layered
