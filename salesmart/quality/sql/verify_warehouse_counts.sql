SELECT 'dim_date' AS table_name, (SELECT count(*) FROM date_members) AS row_count,
       count(*) - count(full_date) AS unlinked_fact_rows,
       (SELECT count(*) FROM date_members) - count(DISTINCT full_date) AS unused_members
FROM described_sales
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM customer_members), count(*) - count(customer_id),
       (SELECT count(*) FROM customer_members) - count(DISTINCT customer_id)
FROM described_sales
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM product_members), count(*) - count(product_id),
       (SELECT count(*) FROM product_members) - count(DISTINCT product_id)
FROM described_sales
UNION ALL
SELECT 'dim_seller', (SELECT count(*) FROM seller_members), count(*) - count(seller_id),
       (SELECT count(*) FROM seller_members) - count(DISTINCT seller_id)
FROM described_sales
UNION ALL
SELECT 'fact_sales', count(*), NULL, NULL FROM described_sales
