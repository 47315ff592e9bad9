SELECT customer_id, customer_unique_id, customer_city, customer_state
FROM clean_customers
WHERE (length(customer_id) > 64 OR length(customer_unique_id) > 64
       OR length(customer_city) > 128 OR length(customer_state) > 2) IS NOT TRUE
