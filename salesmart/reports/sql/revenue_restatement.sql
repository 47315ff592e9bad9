WITH early_payments AS (
    SELECT order_id, sum($exact(payment_value)) AS paid
    FROM clean_payments WHERE export_date <= DATE '2024-01-01' GROUP BY order_id
), earlier AS (
    SELECT year(order_purchase_timestamp) AS year, month(order_purchase_timestamp) AS month,
           count(*) AS orders, $total(paid) AS revenue
    FROM clean_orders LEFT JOIN early_payments USING (order_id)
    WHERE export_date <= DATE '2024-01-01' AND length(order_id) <= 64 AND order_id IN (
        SELECT order_id FROM clean_order_items WHERE export_date <= DATE '2024-01-01')
    GROUP BY ALL
)
SELECT n.year, n.month, coalesce(e.orders, 0) AS orders_then, n.orders AS orders_now,
       coalesce(e.revenue, 0)::DOUBLE AS revenue_then, coalesce(n.revenue, 0) AS revenue_now,
       round(revenue_now - revenue_then, 2) AS revenue_change,
       orders_then > 0 AND (orders_then <> orders_now OR revenue_change <> 0) AS restated
FROM monthly_revenue_order_grain n LEFT JOIN earlier e USING (year, month)
