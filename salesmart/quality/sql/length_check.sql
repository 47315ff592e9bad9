WITH cells(table_name, column_name, max_allowed, cell) AS (
    SELECT 'customers', 'customer_id', 64, customer_id FROM clean_customers
    UNION ALL SELECT 'customers', 'customer_unique_id', 64, customer_unique_id FROM clean_customers
    UNION ALL SELECT 'customers', 'customer_city', 128, customer_city FROM clean_customers
    UNION ALL SELECT 'customers', 'customer_state', 2, customer_state FROM clean_customers
    UNION ALL SELECT 'sellers', 'seller_id', 64, seller_id FROM clean_sellers
    UNION ALL SELECT 'sellers', 'seller_city', 128, seller_city FROM clean_sellers
    UNION ALL SELECT 'sellers', 'seller_state', 2, seller_state FROM clean_sellers
    UNION ALL SELECT 'products', 'product_id', 64, product_id FROM clean_products
    UNION ALL SELECT 'products', 'product_category_name', 128, product_category_name
        FROM clean_products
    UNION ALL SELECT 'orders', 'order_id', 64, order_id FROM clean_orders
)
SELECT table_name, column_name, max_allowed, count(cell) AS checked,
       max(length(cell))::INT AS longest, count(*) FILTER (length(cell) > max_allowed) AS violations
FROM cells
GROUP BY table_name, column_name, max_allowed
