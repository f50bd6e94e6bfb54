-- uses: exact_lines
SELECT order_id, order_item_id, product_id, seller_id,
    valid_price AS price, valid_freight AS freight, exact_total::DOUBLE AS line_total
FROM exact_lines
