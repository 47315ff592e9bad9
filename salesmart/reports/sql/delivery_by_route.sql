WITH trips AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
           date_diff('second', order_purchase_timestamp, order_delivered_customer_date)
               / 86400 AS days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM described_sales JOIN clean_orders USING (order_id)
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
      AND order_delivered_customer_date >= order_purchase_timestamp
)
SELECT seller_state, customer_state, count(*) AS orders, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (late) AS late_orders
FROM trips
GROUP BY seller_state, customer_state
