WITH sales AS (
    SELECT customer_state, date_trunc('month', full_date)::DATE AS month_start,
           $total(payment_value) AS paid
    FROM fact_orders JOIN customer_members USING (customer_id)
    WHERE customer_state IS NOT NULL AND full_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT customer_state, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sales
    ))::DATE AS month_start
    FROM (SELECT DISTINCT customer_state FROM sales)
), series AS (
    SELECT customer_state, month_start, coalesce(paid, 0) AS amount
    FROM grid LEFT JOIN sales USING (customer_state, month_start)
)
SELECT customer_state, month_start, amount::DOUBLE AS revenue,
       amount::DOUBLE / nullif(lag(amount) OVER w, 0)::DOUBLE AS month_ratio,
       amount::DOUBLE / nullif(lag(amount, 12) OVER w, 0)::DOUBLE AS year_ratio,
       (sum(amount) OVER w)::DOUBLE AS cumulative_revenue
FROM series
WINDOW w AS (PARTITION BY customer_state ORDER BY month_start)
