SELECT customer_unique_id, full_date, payment_value
FROM fact_orders JOIN customer_members USING (customer_id)
WHERE customer_unique_id IS NOT NULL AND full_date IS NOT NULL
