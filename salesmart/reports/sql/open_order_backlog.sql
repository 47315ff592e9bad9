WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS placed, order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS promised
    FROM clean_orders
    WHERE order_purchase_timestamp IS NOT NULL
      AND (lower(trim(order_status, ' ')) IN ('canceled', 'unavailable')) IS NOT TRUE
), days AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS full_date
    FROM spans
)
SELECT full_date, count(placed) AS open_orders,
       count(*) FILTER (promised < full_date) AS overdue_orders
FROM days
LEFT JOIN spans ON placed <= full_date AND full_date < coalesce(arrived, DATE 'infinity')
GROUP BY full_date
