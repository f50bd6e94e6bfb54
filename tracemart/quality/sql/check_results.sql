-- uses: repeated_keys, unexpected_values, out_of_range_rows
WITH offences(table_name, expectation, row_count) AS (
    SELECT table_name, 'unique', row_count FROM repeated_keys
    UNION ALL SELECT table_name, 'in_set', row_count FROM unexpected_values
    UNION ALL SELECT table_name, 'between', 1 FROM out_of_range_rows
), checks(table_name, column_name, expectation, threshold, all_rows, filled_rows) AS (
    SELECT 'orders', 'order_id', unnest(['not_null', 'unique']), 100, count(*), count(order_id) FROM raw_orders
    UNION ALL
    SELECT 'orders', 'customer_id', 'not_null', 100, count(*), count(customer_id) FROM raw_orders
    UNION ALL
    SELECT 'orders', 'order_status', 'in_set', 100, count(*), count(order_status) FROM raw_orders
    UNION ALL
    SELECT 'orders', 'order_purchase_timestamp', 'not_null', 90, count(*), count(order_purchase_timestamp)
    FROM raw_orders
    UNION ALL
    SELECT 'order_payments', 'order_id', 'not_null', 100, count(*), count(order_id) FROM raw_order_payments
    UNION ALL
    SELECT 'order_payments', 'payment_value', 'between', 99, count(*), count(payment_value) FROM raw_order_payments
    UNION ALL
    SELECT 'order_payments', 'payment_type', 'in_set', 100, count(*), count(payment_type) FROM raw_order_payments
    UNION ALL
    SELECT 'products', 'product_id', unnest(['not_null', 'unique']), 100, count(*), count(product_id)
    FROM raw_products
    UNION ALL
    SELECT 'products', 'product_weight_g', 'between', 95, count(*), count(product_weight_g) FROM raw_products
), counted AS (
    SELECT table_name, column_name, expectation, threshold,
        if(expectation = 'not_null', all_rows, filled_rows) AS evaluated_count,
        if(expectation = 'not_null', all_rows - filled_rows, coalesce(sum(row_count), 0))::BIGINT AS unexpected_count
    FROM checks
    LEFT JOIN offences USING (table_name, expectation)
    GROUP BY table_name, column_name, expectation, threshold, all_rows, filled_rows
)
SELECT * EXCLUDE (threshold), 100 * (evaluated_count - unexpected_count) >= threshold * evaluated_count AS passed
FROM counted
