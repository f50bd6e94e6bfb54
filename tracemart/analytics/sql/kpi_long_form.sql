-- uses: monthly_kpis
SELECT year_month,
    unnest(['order_count', 'revenue', 'card_orders', 'boleto_orders']) AS metric,
    unnest([order_count, revenue, card_orders, boleto_orders]::DOUBLE[]) AS metric_value
FROM monthly_kpis
