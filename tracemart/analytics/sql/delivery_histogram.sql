-- uses: paid_orders
SELECT delivery_days // 3 + 1 AS bin, 3 * (bin - 1) AS lower_days, 3 * bin AS upper_days, count(*) AS order_count
FROM paid_orders
WHERE delivery_days BETWEEN 0 AND 119
GROUP BY bin
