-- uses: stg_orders, stg_customers, stg_order_items, stg_order_payments
WITH joins(joined_table) AS (VALUES ('customers'), ('order_items'), ('order_payments')),
order_keys AS (
    SELECT joined_table, if(joined_table = 'customers', customer_id, order_id) AS id FROM stg_orders, joins
), joined_keys(joined_table, id) AS (
    SELECT 'customers', customer_id FROM stg_customers
    UNION ALL SELECT 'order_items', order_id FROM stg_order_items
    UNION ALL SELECT 'order_payments', order_id FROM stg_order_payments
), lone_orders AS (FROM order_keys ANTI JOIN joined_keys USING (joined_table, id)),
lone_joined AS (FROM joined_keys ANTI JOIN order_keys USING (joined_table, id))
SELECT joined_table,
    (SELECT count(*) FROM stg_orders) AS order_rows,
    (SELECT count(*) FROM lone_orders WHERE joined_table = joins.joined_table) AS orders_unmatched,
    (SELECT count(*) FROM joined_keys WHERE joined_table = joins.joined_table) AS joined_rows,
    (SELECT count(*) FROM lone_joined WHERE joined_table = joins.joined_table) AS joined_unmatched
FROM joins
