WITH days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM fact_orders
), series AS (
    SELECT full_date, count(order_id) AS orders, coalesce($total(payment_value), 0) AS amount
    FROM days LEFT JOIN fact_orders USING (full_date) GROUP BY full_date
)
SELECT full_date, orders, amount::DOUBLE AS revenue,
       CASE WHEN row_number() OVER w >= 7
            THEN (sum(amount) OVER (w ROWS 6 PRECEDING))::DOUBLE / 7 END AS mean_7_days,
       CASE WHEN row_number() OVER w >= 28
            THEN (sum(amount) OVER (w ROWS 27 PRECEDING))::DOUBLE / 28 END AS mean_28_days
FROM series
WINDOW w AS (ORDER BY full_date)
