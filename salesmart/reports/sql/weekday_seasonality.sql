SELECT month(full_date)::SMALLINT AS month, (dayofweek(full_date) + 1)::SMALLINT AS day_of_week,
       count(*) AS days, sum(orders)::BIGINT AS orders, avg(revenue) AS mean_revenue,
       avg(revenue) / nullif((SELECT avg(revenue) FROM daily_revenue_trend), 0) AS seasonal_index
FROM daily_revenue_trend
GROUP BY 1, 2
