WITH paid AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start, order_id,
           lower(trim(payment_type, ' ')) AS payment_type, payment_value,
           $number(payment_installments) AS installments
    FROM clean_payments JOIN clean_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
), totals AS (
    SELECT month_start, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
           coalesce($total(payment_value), 0) AS money,
           avg(installments) FILTER (installments >= 1) AS mean_installments
    FROM paid GROUP BY month_start, payment_type
)
SELECT month_start, payment_type, payments, orders, money::DOUBLE AS amount,
       money::DOUBLE / nullif(sum(money) OVER (PARTITION BY month_start), 0)::DOUBLE
           AS amount_share,
       mean_installments
FROM totals
