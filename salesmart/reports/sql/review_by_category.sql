SELECT product_category_name, count(*) AS items_sold, count(review_score) AS scored_items,
       avg(review_score) AS mean_score
FROM described_sales
WHERE product_category_name IS NOT NULL
GROUP BY ALL
