SELECT order_id, sum($exact(payment_value))::VARCHAR::DOUBLE AS payment_value
FROM clean_payments
GROUP BY order_id
