WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_category_name AS name
    FROM described_sales WHERE product_category_name IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS n, greatest(5, (n + 499) // 500) AS needed FROM contents
), held(order_id, names) AS (
    SELECT order_id, [name] FROM contents
    QUALIFY count(*) OVER (PARTITION BY name) >= (SELECT needed FROM baskets)
    UNION ALL
    SELECT order_id, list_append(names, name) FROM held JOIN contents USING (order_id)
    WHERE name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, name) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size, count(*) AS orders,
       count(*) / (SELECT n FROM baskets) AS support
FROM held
GROUP BY names
