SELECT export_date AS ingestion_date, count(*) AS row_count,
       count(DISTINCT raw_order_items) AS distinct_rows, count(DISTINCT order_id) AS orders
FROM raw_order_items
GROUP BY export_date
