-- uses: kpi_points
SELECT metric, count(observed) AS month_count, avg(observed) AS mean_value, median(observed) AS median_value,
    stddev_samp(observed) AS stddev_value, min(observed) AS min_value, max(observed) AS max_value
FROM unnest(
    ['order_count', 'revenue', 'avg_ticket', 'on_time_pct', 'avg_delivery_days', 'customer_count', 'total_items']
) metrics(metric)
LEFT JOIN kpi_points USING (metric)
GROUP BY metric
