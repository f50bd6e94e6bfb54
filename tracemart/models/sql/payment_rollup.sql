-- uses: stg_order_payments
SELECT order_id,
    (sum(amount::DECIMAL(36, 2)) OVER of_order)::DOUBLE AS total_paid,
    count(*) OVER of_order AS payment_count,
    max(installments) OVER of_order AS max_installments,
    payment_type
FROM stg_order_payments
WINDOW of_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (of_order ORDER BY amount DESC, payment_sequential NULLS LAST, payment_type NULLS LAST) = 1
