SELECT product_category_name, count(*) AS items_sold, coalesce($total(price), 0)::DOUBLE AS revenue,
       coalesce($total(freight_value), 0)::DOUBLE AS freight
FROM clean_order_items LEFT JOIN product_members USING (product_id)
GROUP BY product_category_name
