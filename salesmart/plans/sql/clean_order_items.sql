SELECT order_id, order_item_id, product_id, seller_id,
       $time(shipping_limit_date) AS shipping_limit_date,
       $number(price) AS price, $number(freight_value) AS freight_value, export_date
FROM (
    SELECT * EXCLUDE (export_date), min(export_date) AS export_date
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
