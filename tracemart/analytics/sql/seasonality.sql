-- uses: monthly_kpis
SELECT month(month) AS month_number,
    ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month(month)] AS month_name,
    count(*) AS year_count, avg(order_count) AS avg_orders, avg(revenue) AS avg_revenue
FROM monthly_kpis
GROUP BY ALL
