SELECT product_id, product_category_name, product_weight_g
FROM clean_products
WHERE (length(product_id) > 64 OR length(product_category_name) > 128) IS NOT TRUE
