SELECT customer_id, customer_unique_id, upper(customer_city) AS customer_city,
       upper(customer_state) AS customer_state, export_date
FROM (
    SELECT * FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY export_date, customer_unique_id, customer_city, customer_state) = 1
)
