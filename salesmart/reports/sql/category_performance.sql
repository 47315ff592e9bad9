SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       rank() OVER (ORDER BY items_sold DESC) AS items_rank,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT product_category_name, count(*) AS items_sold, count(DISTINCT order_id) AS orders,
           coalesce($total(price), 0)::DOUBLE AS revenue
    FROM described_sales GROUP BY ALL
)
