SELECT order_id, o.order_purchase_timestamp::DATE AS full_date, o.customer_id, i.product_id,
       i.seller_id, i.price, i.freight_value, p.payment_value, r.review_score
FROM clean_order_items i
JOIN clean_orders o USING (order_id)
LEFT JOIN payments_per_order p USING (order_id)
LEFT JOIN reviews_per_order r USING (order_id)
WHERE length(order_id) <= 64
