-- uses: stg_orders, stg_customers, item_rollup, payment_rollup
SELECT stg_orders.*, city AS customer_city, state AS customer_state,
    delivered_customer_at <= estimated_delivery_at AS on_time,
    coalesce(COLUMNS(['item_count', 'product_count', 'seller_count', 'subtotal', 'total_freight', 'total_paid']), 0),
    payment_count, max_installments, payment_type,
    TIMESTAMP '2025-07-01' AS processed_at
FROM stg_orders
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
