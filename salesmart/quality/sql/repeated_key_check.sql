WITH versions(table_name, content) AS (
    SELECT 'raw_customers', [*COLUMNS(* EXCLUDE (export_date))] FROM raw_customers
    UNION ALL SELECT 'raw_orders', [*COLUMNS(* EXCLUDE (export_date))] FROM raw_orders
    UNION ALL SELECT 'raw_order_reviews', [*COLUMNS(* EXCLUDE (export_date))] FROM raw_order_reviews
    UNION ALL SELECT 'raw_products', [*COLUMNS(* EXCLUDE (export_date))] FROM raw_products
    UNION ALL SELECT 'raw_sellers', [*COLUMNS(* EXCLUDE (export_date))] FROM raw_sellers
    UNION ALL SELECT 'category_translation', [*COLUMNS(*)] FROM category_translation
)
SELECT table_name, content[1] AS key_value, count(*) AS row_count,
       count(DISTINCT content) AS version_count
FROM versions
WHERE content[1] IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
