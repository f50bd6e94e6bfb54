-- uses: paid_orders
SELECT *, row_number() OVER (ORDER BY on_time_pct, customer_state) AS position
FROM (
    SELECT customer_state, count(*) AS order_count, count(*) FILTER (on_time) AS on_time_count,
        round_even(1000 * on_time_count / order_count, 0) / 10 AS on_time_pct
    FROM paid_orders
    WHERE customer_state IS NOT NULL AND on_time IS NOT NULL
    GROUP BY customer_state
)
