-- uses: raw_order_payments
SELECT * EXCLUDE (payment_value) RENAME (payment_installments AS installments),
    round(payment_value::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS amount
FROM raw_order_payments
WHERE order_id IS NOT NULL AND payment_value > 0
