-- uses: stg_order_items
WITH sorted AS (
    SELECT list(price ORDER BY price) AS prices, 99 * (count(*) - 1) AS place FROM stg_order_items WHERE price > 0
), bound AS (
    SELECT prices[place // 100 + 1] AS low, prices[(place + 99) // 100 + 1] AS high,
        low + place % 100 / 100 * (high - low) AS cut
    FROM sorted
)
SELECT order_id, order_item_id, product_id, seller_id, price, cut FROM stg_order_items JOIN bound ON price < high
