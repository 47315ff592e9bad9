WITH source_names AS (
    SELECT product_id, product_category_name AS name FROM raw_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY export_date, product_category_name) = 1
)
SELECT name AS product_category_name, count(DISTINCT product_id) AS products,
       count(order_id) AS items_sold, coalesce($total(price), 0)::DOUBLE AS revenue,
       (SELECT min(t.product_category_name_english) FROM category_translation t
        WHERE lower(trim(t.product_category_name, ' ')) = lower(trim(name, ' '))) AS suggested_name
FROM source_names JOIN clean_products p USING (product_id) LEFT JOIN fact_rows USING (product_id)
WHERE name IS NOT NULL AND p.product_category_name IS NULL
GROUP BY name
