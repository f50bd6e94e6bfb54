-- uses: paid_orders
WITH typed AS (FROM paid_orders WHERE payment_type IS NOT NULL),
kept AS (
    SELECT payment_type, cents, quantile_cont(cents::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY payment_type) AS q
    FROM typed
    WHERE cents < (SELECT list(cents ORDER BY cents)[99 * count(*) // 100 + 1] FROM typed)
)
SELECT payment_type, count(*) AS order_count, q[1] / 100 AS q1, q[2] / 100 AS median_value, q[3] / 100 AS q3,
    min(cents) FILTER (inside) / 100 AS lower_whisker,
    max(cents) FILTER (inside) / 100 AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM (SELECT *, cents BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside FROM kept)
GROUP BY payment_type, q
