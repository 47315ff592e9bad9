SELECT order_id, customer_id, full_date, count(*) AS item_count,
       count(DISTINCT seller_id) AS seller_count, $total(price)::DOUBLE AS price_total,
       $total(freight_value)::DOUBLE AS freight_total, payment_value, review_score
FROM fact_rows
GROUP BY ALL
