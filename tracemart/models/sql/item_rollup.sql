-- uses: exact_lines
SELECT order_id,
    count(*) AS item_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT seller_id) AS seller_count,
    coalesce(round(sum(exact_price), 2), 0)::DOUBLE AS subtotal,
    coalesce(round(sum(exact_freight), 2), 0)::DOUBLE AS total_freight,
    coalesce(sum(exact_total), 0)::DOUBLE AS items_total
FROM exact_lines
GROUP BY order_id
