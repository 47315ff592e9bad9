SELECT export_date, count(*) AS orders, count(*) - count(day) AS undated_orders,
       count(*) FILTER (export_date - day > 45) AS late_orders,
       max(export_date - day)::INT AS max_lag_days,
       count(DISTINCT date_trunc('month', day)) AS months_touched
FROM (SELECT export_date, order_purchase_timestamp::DATE AS day FROM clean_orders)
GROUP BY export_date
