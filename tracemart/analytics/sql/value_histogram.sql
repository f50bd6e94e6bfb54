-- uses: paid_orders
-- A value is below the interpolated quantile exactly if it is below the value at the next whole place.
WITH kept AS (
    SELECT cents, min(cents) OVER () AS low, max(cents) OVER () - low AS width
    FROM paid_orders
    WHERE cents < (SELECT list(cents ORDER BY cents)[99 * count(*) // 100 + 1] FROM paid_orders)
)
SELECT bin, (low + (bin - 1) * width / 50) / 100 AS lower_edge, (low + bin * width / 50) / 100 AS upper_edge,
    count(*) AS order_count
FROM (SELECT *, if(width = 0, 1, least(50 * (cents - low) // width + 1, 50))::BIGINT AS bin FROM kept)
GROUP BY ALL
