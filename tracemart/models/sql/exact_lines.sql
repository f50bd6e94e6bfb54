-- uses: distinct_order_items
SELECT order_id, order_item_id, product_id, seller_id,
    if(price > 0, price, NULL) AS valid_price,
    if(freight_value >= 0, freight_value, NULL) AS valid_freight,
    valid_price::VARCHAR::DECIMAL(38, 24) AS exact_price,
    valid_freight::VARCHAR::DECIMAL(38, 24) AS exact_freight,
    round(exact_price + exact_freight, 2) AS exact_total
FROM distinct_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
