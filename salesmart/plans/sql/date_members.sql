SELECT full_date, year(full_date)::SMALLINT AS year, month(full_date)::SMALLINT AS month,
       quarter(full_date)::SMALLINT AS quarter, (dayofweek(full_date) + 1)::SMALLINT AS day_of_week
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS full_date FROM clean_orders)
WHERE full_date IS NOT NULL
