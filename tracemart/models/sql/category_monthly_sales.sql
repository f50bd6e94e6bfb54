-- uses: delivered_lines
WITH named AS (
    SELECT *, (SELECT min(product_category_name) FROM src_products p WHERE p.product_id = l.product_id) AS name
    FROM delivered_lines l
), translated AS (
    SELECT *, (
        SELECT min(product_category_name_english) FROM src_product_category_translation
        WHERE product_category_name = name
    ) AS english
    FROM named
)
SELECT coalesce(english, name, 'unknown') AS category, year_month,
    count(DISTINCT order_id) AS order_count,
    count(*) AS item_count,
    coalesce(round(sum(exact_price), 2), 0)::DOUBLE AS sales,
    coalesce(round(sum(exact_freight), 2), 0)::DOUBLE AS freight
FROM translated
GROUP BY ALL
