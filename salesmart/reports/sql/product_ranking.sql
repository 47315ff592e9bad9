WITH earners AS (
    SELECT product_id, product_category_name, count(*) AS items_sold, $total(price) AS amount
    FROM described_sales WHERE product_id IS NOT NULL GROUP BY ALL HAVING amount > 0
)
SELECT product_id, product_category_name, items_sold, amount::DOUBLE AS revenue,
       row_number() OVER w AS overall_rank,
       row_number() OVER (
           PARTITION BY product_category_name ORDER BY amount DESC, product_id) AS category_rank,
       (sum(amount) OVER w)::DOUBLE / (sum(amount) OVER ())::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (sum(amount) OVER w - amount) < 80 * sum(amount) OVER () THEN 'A'
            WHEN 100 * (sum(amount) OVER w - amount) < 95 * sum(amount) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM earners
WINDOW w AS (ORDER BY amount DESC, product_id)
