SELECT product_category_name, $total(price)::DOUBLE AS total_revenue, count(*) AS items_sold
FROM described_sales
WHERE product_category_name IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, product_category_name
LIMIT 10
