-- uses: raw_orders, raw_order_payments
WITH seen(table_name, column_name, unexpected_value, allowed) AS (
    SELECT 'orders', 'order_status', order_status, order_status IN (
        'delivered', 'shipped', 'processing', 'canceled', 'invoiced', 'unavailable', 'created', 'approved'
    )
    FROM raw_orders
    UNION ALL
    SELECT 'order_payments', 'payment_type', payment_type,
        payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
    FROM raw_order_payments
)
SELECT table_name, column_name, unexpected_value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM seen
WHERE unexpected_value IS NOT NULL
GROUP BY table_name, column_name, unexpected_value, allowed
QUALIFY NOT allowed
