-- uses: raw_orders
WITH orders AS (
    SELECT *, coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS year_month FROM raw_orders
), marks(year_month, column_name, expectation, threshold, broken) AS (
    SELECT year_month, 'order_id', 'not_null', 100, order_id IS NULL FROM orders
    UNION ALL
    SELECT year_month, 'order_id', 'unique', 100,
        if(order_id IS NULL, NULL, count(*) OVER (PARTITION BY order_id, year_month) > 1)
    FROM orders
    UNION ALL
    SELECT year_month, 'customer_id', 'not_null', 100, customer_id IS NULL FROM orders
    UNION ALL
    SELECT year_month, 'order_status', 'in_set', 100, order_status NOT IN (
        'delivered', 'shipped', 'processing', 'canceled', 'invoiced', 'unavailable', 'created', 'approved'
    )
    FROM orders
    UNION ALL
    SELECT year_month, 'order_purchase_timestamp', 'not_null', 90, order_purchase_timestamp IS NULL FROM orders
)
SELECT year_month, column_name, expectation,
    count(broken) AS evaluated_count,
    count(*) FILTER (broken) AS unexpected_count,
    100 * (evaluated_count - unexpected_count) >= threshold * evaluated_count AS passed
FROM marks
GROUP BY year_month, column_name, expectation, threshold
