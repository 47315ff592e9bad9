SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       column_name IN ('customer_id', 'order_id', 'product_id')
           OR (table_name = 'raw_sellers' AND column_name = 'seller_id') AS required,
       NOT required OR null_count = 0 AS passed
FROM raw_cells
GROUP BY table_name, column_name
