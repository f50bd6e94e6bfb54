-- uses: distinct_order_items, raw_order_payments, raw_products
WITH documents(table_name, document) AS (
    SELECT 'orders', to_json(t) FROM (SELECT DISTINCT * FROM src_orders) t
    UNION ALL SELECT 'customers', to_json(t) FROM (SELECT DISTINCT * FROM src_customers) t
    UNION ALL SELECT 'order_items', to_json(t) FROM distinct_order_items t
    UNION ALL SELECT 'order_payments', to_json(t) FROM raw_order_payments t
    UNION ALL SELECT 'products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'sellers', to_json(t) FROM (SELECT DISTINCT * FROM src_sellers) t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM (SELECT DISTINCT * FROM src_order_reviews) t
    UNION ALL SELECT 'geolocation', to_json(t) FROM (
        SELECT DISTINCT COLUMNS('prefix|city|state'), if(isnan(COLUMNS('_lat|_lng')), NULL, COLUMNS('_lat|_lng'))
        FROM src_geolocation
    ) t
    UNION ALL SELECT 'product_category_translation', to_json(t)
    FROM (SELECT DISTINCT * FROM src_product_category_translation) t
), cells AS (
    SELECT table_name, key AS column_name, value ->> '$' AS text FROM documents, json_each(document)
), all_columns AS (
    SELECT table_name[5:] AS table_name, column_name FROM information_schema.columns
    WHERE starts_with(table_name, 'src_')
)
SELECT table_name, column_name,
    count(cells.column_name) AS evaluated_count,
    evaluated_count - count(text) FILTER (
        NOT regexp_matches(column_name, 'date|timestamp')
        OR regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND text >= '0001' AND try_cast(text AS TIMESTAMP) IS NOT NULL
    ) AS null_count,
    10 * null_count <= evaluated_count AS passed
FROM all_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
