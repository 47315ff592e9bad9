SELECT seller_id, seller_state, count(*) AS items_sold, count(review_score) AS scored_items,
       avg(review_score) AS mean_score
FROM described_sales
WHERE seller_id IS NOT NULL
GROUP BY ALL
