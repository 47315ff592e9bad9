WITH known(column_name, id) AS (
    SELECT 'customer_id', customer_id FROM clean_customers
    UNION ALL SELECT 'order_id', order_id FROM clean_orders
    UNION ALL SELECT 'product_id', product_id FROM clean_products
    UNION ALL SELECT 'seller_id', seller_id FROM clean_sellers
)
SELECT o.*, min(id) AS suggested_id
FROM orphan_check o JOIN known
    ON known.column_name = o.column_name AND lower(trim(id, ' ')) = lower(trim(missing_id, ' '))
GROUP BY ALL
HAVING count(*) = 1
