SELECT DISTINCT * REPLACE (if(isnan(payment_value), NULL, payment_value) AS payment_value) FROM src_order_payments
