SELECT order_id, customer_id, order_status,
       $time(order_purchase_timestamp) AS order_purchase_timestamp,
       $time(order_approved_at) AS order_approved_at,
       $time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       $time(order_delivered_customer_date) AS order_delivered_customer_date,
       $time(order_estimated_delivery_date) AS order_estimated_delivery_date,
       export_date
FROM (
    SELECT * FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY export_date, customer_id, order_status, order_purchase_timestamp,
                 order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
                 order_estimated_delivery_date) = 1
)
