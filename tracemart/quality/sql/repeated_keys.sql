-- uses: raw_orders, raw_products
WITH ids(table_name, key_value) AS (
    SELECT 'orders', order_id FROM raw_orders
    UNION ALL SELECT 'customers', customer_id FROM (SELECT DISTINCT * FROM src_customers)
    UNION ALL SELECT 'products', product_id FROM raw_products
)
SELECT table_name, key_value, count(*) AS row_count FROM ids GROUP BY ALL HAVING count(key_value) > 1
