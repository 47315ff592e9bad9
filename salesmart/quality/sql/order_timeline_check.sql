WITH steps(order_id, position, name, moment) AS (
    SELECT order_id, 1, 'order_purchase_timestamp', order_purchase_timestamp FROM clean_orders
    UNION ALL SELECT order_id, 2, 'order_approved_at', order_approved_at FROM clean_orders
    UNION ALL SELECT order_id, 3, 'order_delivered_carrier_date', order_delivered_carrier_date
        FROM clean_orders
    UNION ALL SELECT order_id, 4, 'order_delivered_customer_date', order_delivered_customer_date
        FROM clean_orders
)
SELECT order_id, later.name AS step, earlier.name AS dated_before,
       date_diff('second', later.moment, earlier.moment) AS seconds_early
FROM steps earlier JOIN steps later USING (order_id)
WHERE earlier.position < later.position AND later.moment < earlier.moment
