-- uses: raw_orders
SELECT order_id, customer_id, order_status,
    order_purchase_timestamp AS purchased_at,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND order_approved_at >= '0001' THEN try_cast(order_approved_at AS TIMESTAMP) END AS approved_at,
    order_delivered_customer_date AS delivered_customer_at,
    order_estimated_delivery_date AS estimated_delivery_at,
    delivered_customer_at::DATE - purchased_at::DATE AS delivery_days
FROM raw_orders
WHERE order_id IS NOT NULL
