-- uses: raw_order_payments, raw_products
WITH ranged(table_name, row_key, observed, low) AS (
    SELECT 'order_payments', order_id, payment_value, 0.01::DOUBLE FROM raw_order_payments
    UNION ALL
    SELECT 'products', product_id, product_weight_g, 1 FROM raw_products
)
SELECT table_name, row_key, observed, if(observed < low, 'below', 'above') AS side
FROM ranged
WHERE observed NOT BETWEEN low AND 100000
