-- uses: stg_orders, stg_customers, stg_order_items, stg_order_payments
WITH sizes(table_name, source_rows, distinct_rows, keyed_rows, staged_rows) AS (
    SELECT 'orders', (SELECT count(*) FROM src_orders), count(*), count(order_id), (SELECT count(*) FROM stg_orders)
    FROM raw_orders
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM src_customers), count(*), count(customer_id),
        (SELECT count(*) FROM stg_customers)
    FROM (SELECT DISTINCT * FROM src_customers)
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM src_order_items), count(*), count(order_id || product_id),
        (SELECT count(*) FROM stg_order_items)
    FROM distinct_order_items
    UNION ALL
    SELECT 'order_payments', (SELECT count(*) FROM src_order_payments), count(*), count(order_id),
        (SELECT count(*) FROM stg_order_payments)
    FROM raw_order_payments
)
SELECT table_name, source_rows, source_rows - distinct_rows AS repeated_rows,
    distinct_rows - keyed_rows AS missing_key_rows, keyed_rows - staged_rows AS rule_rows, staged_rows
FROM sizes
