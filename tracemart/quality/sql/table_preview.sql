-- uses: distinct_order_items
SELECT row_number() OVER (
    ORDER BY price DESC NULLS LAST, order_id, order_item_id, product_id, seller_id, shipping_limit_date, freight_value
) AS position, *
FROM distinct_order_items
QUALIFY position <= 5
