SELECT grouping(month_start) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name) = 0 AS by_category,
       month_start, customer_state, product_category_name, count(*) AS items_sold,
       count(DISTINCT order_id) AS orders, coalesce($total(price), 0)::DOUBLE AS revenue,
       avg(review_score) AS mean_score
FROM (SELECT *, date_trunc('month', full_date)::DATE AS month_start FROM described_sales)
GROUP BY CUBE (month_start, customer_state, product_category_name)
HAVING count(*) > 0
