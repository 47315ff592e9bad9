SELECT order_id, payment_sequential, payment_type, payment_installments,
       $number(payment_value) AS payment_value, export_date
FROM (
    SELECT * EXCLUDE (export_date), min(export_date) AS export_date
    FROM raw_order_payments
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
