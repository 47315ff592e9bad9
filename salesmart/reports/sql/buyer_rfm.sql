WITH buyers AS (
    SELECT customer_unique_id,
           ((SELECT max(full_date) FROM buyer_orders) - max(full_date))::INT AS recency_days,
           count(*) AS orders, coalesce($total(payment_value), 0)::DOUBLE AS spent
    FROM buyer_orders GROUP BY customer_unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS money_score
FROM buyers
