-- uses: distinct_order_items
SELECT * REPLACE (
    CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND shipping_limit_date >= '0001' THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date
)
FROM distinct_order_items
