SELECT year, month, count(*) AS orders, count(payment_value) AS paid_orders,
       $total(payment_value)::DOUBLE AS revenue, revenue / paid_orders AS mean_order_value
FROM fact_orders JOIN date_members USING (full_date)
GROUP BY year, month
