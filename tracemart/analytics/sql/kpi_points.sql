-- uses: monthly_kpis
SELECT year_month, position, metric, observed
FROM (
    SELECT year_month, row_number() OVER (ORDER BY month) - 1 AS position,
        COLUMNS(* EXCLUDE (month, year_month))::DOUBLE
    FROM monthly_kpis
) UNPIVOT INCLUDE NULLS (
    observed FOR metric
    IN (order_count, revenue, avg_ticket, on_time_pct, avg_delivery_days, customer_count, total_items)
)
