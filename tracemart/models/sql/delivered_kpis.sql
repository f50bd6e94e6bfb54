-- uses: fact_orders
-- Per month (with a null state) and per state and month. Means are rounded in whole numbers.
WITH totals AS (
    SELECT coalesce(customer_state, 'unknown') AS state, date_trunc('month', purchased_at) AS month,
        count(*) AS n,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        sum((total_paid::DECIMAL(30, 2) * 100)::HUGEINT) AS cents,
        sum(total_freight::DECIMAL(30, 2)) AS freight,
        sum(item_count) AS items,
        count(*) FILTER (on_time) AS punctual,
        nullif(count(on_time), 0) AS judged,
        sum(delivery_days) AS days,
        nullif(count(delivery_days), 0) AS timed,
        count(*) FILTER (payment_type = 'credit_card') AS card_orders,
        count(*) FILTER (payment_type = 'boleto') AS boleto_orders
    FROM fact_orders
    WHERE order_status = 'delivered' AND purchased_at IS NOT NULL
    GROUP BY GROUPING SETS ((month), (state, month))
)
SELECT state AS customer_state, month::TIMESTAMP AS month, strftime(month, '%Y-%m') AS year_month,
    order_count, customer_count,
    cents / 100 AS revenue,
    (2 * cents + n) // (2 * n) / 100 AS avg_ticket,
    freight::DOUBLE AS total_freight,
    items::BIGINT AS total_items,
    (200 * items + n) // (2 * n) / 100 AS avg_items,
    (20000 * punctual + judged) // (2 * judged) / 100 AS on_time_pct,
    sign(days) * ((20 * abs(days) + timed) // (2 * timed)) / 10 AS avg_delivery_days,
    card_orders, boleto_orders
FROM totals
