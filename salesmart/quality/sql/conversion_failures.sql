SELECT table_name, column_name, cell AS raw_value, count(*) AS row_count,
       min(export_date) AS first_export, max(export_date) AS last_export
FROM raw_cells
WHERE cell IS NOT NULL AND (
    column_name IN ('price', 'freight_value', 'payment_value', 'review_score', 'product_weight_g')
        AND $number(cell) IS NULL
    OR column_name IN ('order_purchase_timestamp', 'order_approved_at',
                       'order_delivered_carrier_date', 'order_delivered_customer_date',
                       'order_estimated_delivery_date', 'shipping_limit_date')
        AND $time(cell) IS NULL)
GROUP BY ALL
