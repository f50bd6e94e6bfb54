-- uses: distances
SELECT there.source AS dataset, min(there.target) AS cycle_group, count(*) AS group_size,
    bool_or(there.source = there.target AND there.hops = 1) AS self_loop
FROM distances there
JOIN distances back ON back.source = there.target AND back.target = there.source
GROUP BY there.source
