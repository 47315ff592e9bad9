WITH due AS (
    SELECT order_id, min(export_date) AS first_seen, min(export_date) + 14 AS deadline
    FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY order_id
), exports AS (
    SELECT export_date FROM raw_orders UNION SELECT export_date FROM raw_order_payments
)
SELECT * FROM due
WHERE deadline < (SELECT max(export_date) FROM exports) AND NOT EXISTS (
    FROM raw_order_payments p WHERE p.order_id = due.order_id AND p.export_date <= deadline)
