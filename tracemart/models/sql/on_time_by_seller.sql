-- uses: stg_orders, exact_lines
SELECT seller_id,
    count(*) AS order_count,
    count(*) FILTER (delivered_customer_at > estimated_delivery_at) AS late_count,
    100 * (order_count - late_count) / order_count AS on_time_pct,
    sum(delivery_days) / nullif(count(delivery_days), 0) AS avg_delivery_days
FROM stg_orders
JOIN (SELECT DISTINCT order_id, seller_id FROM exact_lines WHERE seller_id IS NOT NULL) USING (order_id)
WHERE order_status = 'delivered' AND delivered_customer_at IS NOT NULL AND estimated_delivery_at IS NOT NULL
GROUP BY seller_id
