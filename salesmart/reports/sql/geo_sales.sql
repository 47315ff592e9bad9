WITH placed AS (
    SELECT * FROM fact_orders JOIN customer_members USING (customer_id)
), places AS (
    SELECT 'state' AS level, customer_state, NULL AS customer_city, count(*) AS orders,
           coalesce($total(payment_value), 0)::DOUBLE AS revenue
    FROM placed GROUP BY customer_state
    UNION ALL
    SELECT 'city', customer_state, customer_city, count(*),
           coalesce($total(payment_value), 0)::DOUBLE
    FROM placed GROUP BY customer_state, customer_city
)
SELECT *, rank() OVER (
    PARTITION BY level, CASE level WHEN 'city' THEN customer_state END ORDER BY revenue DESC
) AS revenue_rank
FROM places
