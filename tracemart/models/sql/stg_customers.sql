SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id,
    lower(trim(customer_city, ' ' || chr(160))) AS city,
    upper(trim(customer_state, ' ' || chr(160))) AS state
FROM src_customers
WHERE customer_id IS NOT NULL
ORDER BY customer_unique_id NULLS LAST, city NULLS LAST, state NULLS LAST
