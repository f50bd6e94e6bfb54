-- uses: item_rollup, payment_rollup
WITH balances AS (
    SELECT order_id, coalesce(items_total, 0) AS items_total, coalesce(total_paid, 0) AS total_paid
    FROM (SELECT DISTINCT order_id FROM src_orders)
    LEFT JOIN item_rollup USING (order_id)
    LEFT JOIN payment_rollup USING (order_id)
)
SELECT *, (total_paid::DECIMAL(36, 2) - items_total::DECIMAL(36, 2))::DOUBLE AS difference
FROM balances
WHERE difference <> 0
