-- uses: paid_orders
WITH found(metric, value_count, quantiles) AS (
    SELECT 'total_paid', count(*), quantile_cont(total_paid, [0.25, 0.5, 0.75, 0.9, 0.99]) FROM paid_orders
    UNION ALL
    SELECT 'delivery_days', count(delivery_days), quantile_cont(delivery_days::DOUBLE, [0.25, 0.5, 0.75, 0.9, 0.99])
    FROM paid_orders
)
SELECT metric, unnest([25, 50, 75, 90, 99])::BIGINT AS quantile_pct, value_count, unnest(quantiles) AS quantile_value
FROM found
