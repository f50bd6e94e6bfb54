-- uses: stg_orders, exact_lines
SELECT *
FROM exact_lines
JOIN (
    SELECT order_id, strftime(min(purchased_at), '%Y-%m') AS year_month
    FROM stg_orders
    WHERE order_status = 'delivered'
    GROUP BY order_id
    HAVING count(purchased_at) > 0
) USING (order_id)
