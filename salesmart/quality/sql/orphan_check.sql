WITH dangling(table_name, column_name, missing_id) AS (
    SELECT 'orders', 'customer_id', customer_id
        FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id
        FROM clean_order_items ANTI JOIN clean_orders USING (order_id)
    UNION ALL SELECT 'payments', 'order_id', order_id
        FROM clean_payments ANTI JOIN clean_orders USING (order_id)
    UNION ALL SELECT 'reviews', 'order_id', order_id
        FROM clean_reviews ANTI JOIN clean_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id
        FROM clean_order_items ANTI JOIN clean_products USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id
        FROM clean_order_items ANTI JOIN clean_sellers USING (seller_id)
)
SELECT *, count(*) AS row_count FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
