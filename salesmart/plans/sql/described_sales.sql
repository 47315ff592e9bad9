SELECT f.order_id, d.*, c.*, p.*, s.*, f.price, f.freight_value, f.payment_value, f.review_score
FROM fact_rows f
LEFT JOIN date_members d ON d.full_date = f.full_date
LEFT JOIN customer_members c ON c.customer_id = f.customer_id
LEFT JOIN product_members p ON p.product_id = f.product_id
LEFT JOIN seller_members s ON s.seller_id = f.seller_id
