SELECT DISTINCT product_id, product_category_name, product_photos_qty,
    if(isnan(COLUMNS('_g$|_cm$')), NULL, COLUMNS('_g$|_cm$'))
FROM src_products
