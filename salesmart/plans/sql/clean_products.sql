SELECT p.* REPLACE (
    (SELECT min(t.product_category_name_english) FROM category_translation t
     WHERE t.product_category_name = p.product_category_name) AS product_category_name,
    $number(p.product_weight_g) AS product_weight_g)
FROM (
    SELECT * FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY export_date, product_category_name, product_name_lenght,
                 product_description_lenght, product_photos_qty, product_weight_g,
                 product_length_cm, product_height_cm, product_width_cm) = 1
) p
