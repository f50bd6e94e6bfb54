-- uses: distinct_order_items, raw_products
WITH links(table_name, column_name, parent_table) AS (
    VALUES ('order_items', 'product_id', 'products'),
        ('order_items', 'seller_id', 'sellers'),
        ('order_reviews', 'order_id', 'orders'),
        ('products', 'product_category_name', 'product_category_translation'),
        ('customers', 'customer_zip_code_prefix', 'geolocation'),
        ('sellers', 'seller_zip_code_prefix', 'geolocation')
), used(column_name, id) AS (
    SELECT unnest(['product_id', 'seller_id']), unnest([product_id, seller_id]) FROM distinct_order_items
    UNION ALL SELECT 'order_id', order_id FROM (SELECT DISTINCT * FROM src_order_reviews)
    UNION ALL SELECT 'product_category_name', product_category_name FROM raw_products
    UNION ALL SELECT 'customer_zip_code_prefix', customer_zip_code_prefix FROM (SELECT DISTINCT * FROM src_customers)
    UNION ALL SELECT 'seller_zip_code_prefix', seller_zip_code_prefix FROM (SELECT DISTINCT * FROM src_sellers)
), known(parent_table, id) AS (
    SELECT 'products', product_id FROM src_products
    UNION SELECT 'sellers', seller_id FROM src_sellers
    UNION SELECT 'orders', order_id FROM src_orders
    UNION SELECT 'product_category_translation', product_category_name FROM src_product_category_translation
    UNION SELECT 'geolocation', geolocation_zip_code_prefix FROM src_geolocation
)
SELECT table_name, column_name, count(used.id) AS evaluated_count,
    count(used.id) FILTER (known.id IS NULL) AS orphan_rows,
    count(DISTINCT used.id) FILTER (known.id IS NULL) AS orphan_values,
    parent_table
FROM links
LEFT JOIN used USING (column_name)
LEFT JOIN known USING (parent_table, id)
GROUP BY ALL
