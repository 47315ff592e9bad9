WITH units AS (
    SELECT *, min(shipping_limit_date) OVER (PARTITION BY order_id, seller_id) AS due
    FROM clean_order_items SEMI JOIN seller_members USING (seller_id)
)
SELECT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
       coalesce($total(price), 0)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (order_delivered_carrier_date > due) AS late_handovers,
       count(DISTINCT order_id) FILTER (
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
       ) AS late_arrivals,
       count(DISTINCT order_id) FILTER (review_score <= 2) AS bad_reviews
FROM units JOIN clean_orders USING (order_id) LEFT JOIN reviews_per_order USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
