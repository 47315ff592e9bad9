SELECT order_id, order_item_id, count(*) AS versions,
       round(sum($exact(price)) - max($exact(price)), 2)::DOUBLE AS excess_revenue
FROM clean_order_items
WHERE order_item_id IS NOT NULL
GROUP BY order_id, order_item_id
HAVING count(*) > 1
