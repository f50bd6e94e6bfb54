SELECT DISTINCT * REPLACE (
    if(isnan(price), NULL, price) AS price,
    if(isnan(freight_value), NULL, freight_value) AS freight_value
)
FROM src_order_items
