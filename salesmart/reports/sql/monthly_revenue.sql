SELECT year, month, count(DISTINCT order_id) AS orders, $total(payment_value)::DOUBLE AS revenue
FROM fact_rows JOIN date_members USING (full_date)
GROUP BY year, month
ORDER BY year, month
