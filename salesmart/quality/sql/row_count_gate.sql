WITH figures(table_name, rows_in, identified, rows_out) AS (
    SELECT 'raw_customers', count(*), count(customer_id),
           (SELECT count(*) FROM clean_customers) FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*), count(order_id || customer_id),
           (SELECT count(*) FROM clean_orders) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*), count(order_id || product_id),
           (SELECT count(*) FROM clean_order_items) FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', count(*), count(order_id),
           (SELECT count(*) FROM clean_payments) FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', count(*), count(order_id),
           (SELECT count(*) FROM clean_reviews) FROM raw_order_reviews
    UNION ALL SELECT 'raw_products', count(*), count(product_id),
           (SELECT count(*) FROM clean_products) FROM raw_products
    UNION ALL SELECT 'raw_sellers', count(*), count(seller_id),
           (SELECT count(*) FROM clean_sellers) FROM raw_sellers
)
SELECT table_name, rows_in, rows_in - identified AS missing_key_rows,
       identified - rows_out AS duplicate_rows, rows_out,
       rows_out > 0 AND 100 * rows_out >= 95 * rows_in AS passed
FROM figures
