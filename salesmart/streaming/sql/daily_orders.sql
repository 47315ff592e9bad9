SELECT ($time(order_purchase_timestamp))::DATE AS full_date, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (lower(trim(order_status, ' ')) = 'canceled')
           AS canceled_orders
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND full_date IS NOT NULL
GROUP BY full_date
