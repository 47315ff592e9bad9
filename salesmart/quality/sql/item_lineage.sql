WITH delivered AS (
    SELECT * EXCLUDE (export_date), count(*) AS deliveries, min(export_date) AS first_day,
           max(export_date) AS last_day
    FROM raw_order_items
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key'
                   WHEN order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'unknown_order'
                   WHEN length(order_id) > 64 THEN 'long_order_id'
                   ELSE 'loaded' END AS outcome
    FROM delivered
)
SELECT i.*, o.export_date AS order_day,
       (SELECT export_date FROM clean_customers c JOIN customer_members USING (customer_id)
        WHERE c.customer_id = o.customer_id) AS customer_day,
       (SELECT export_date FROM clean_products p JOIN product_members USING (product_id)
        WHERE p.product_id = i.product_id AND outcome = 'loaded') AS product_day,
       (SELECT export_date FROM clean_sellers s JOIN seller_members USING (seller_id)
        WHERE s.seller_id = i.seller_id AND outcome = 'loaded') AS seller_day,
       (SELECT max(export_date) FROM clean_payments p WHERE p.order_id = o.order_id) AS payment_day,
       (SELECT max(export_date) FROM clean_reviews r WHERE r.order_id = o.order_id) AS review_day
FROM judged i
LEFT JOIN clean_orders o ON o.order_id = CASE WHEN outcome = 'loaded' THEN i.order_id END
