WITH bills AS (
    SELECT order_id,
           round(sum(coalesce($exact(price), 0) + coalesce($exact(freight_value), 0)), 2) AS due
    FROM clean_order_items GROUP BY order_id
), receipts AS (
    SELECT order_id, coalesce($total(payment_value), 0) AS received
    FROM clean_payments GROUP BY order_id
)
SELECT order_id, coalesce(due, 0)::DOUBLE AS billed, coalesce(received, 0)::DOUBLE AS paid,
       (coalesce(received, 0) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN received IS NULL THEN 'no_payment'
            WHEN received > due THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM bills FULL JOIN receipts USING (order_id)
WHERE received IS DISTINCT FROM due
