WITH per_item AS (
    SELECT year, quarter, count(DISTINCT order_id) AS orders, count(*) AS items_sold,
           $total(payment_value)::DOUBLE AS revenue
    FROM fact_rows JOIN date_members USING (full_date) GROUP BY ALL
), per_order AS (
    SELECT year, quarter, $total(payment_value)::DOUBLE AS order_grain_revenue
    FROM fact_orders JOIN date_members USING (full_date) GROUP BY ALL
)
SELECT * FROM per_item JOIN per_order USING (year, quarter)
