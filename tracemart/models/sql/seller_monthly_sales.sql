-- uses: delivered_lines
SELECT seller_id, year_month,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count,
    count(*) AS item_count,
    coalesce(round(sum(exact_price), 2), 0)::DOUBLE AS sales,
    coalesce(round(sum(exact_freight), 2), 0)::DOUBLE AS freight
FROM delivered_lines
WHERE seller_id IS NOT NULL
GROUP BY ALL
