WITH exports AS (
    SELECT customer_id, upper(customer_city) AS city, upper(customer_state) AS state, export_date
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, export_date
        ORDER BY customer_unique_id, customer_city, customer_state) = 1
), moves AS (
    SELECT * FROM exports
    WINDOW w AS (PARTITION BY customer_id ORDER BY export_date)
    QUALIFY row_number() OVER w = 1
         OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT customer_id, (row_number() OVER w)::INT AS version, city AS customer_city,
       state AS customer_state, export_date AS valid_from, lead(export_date) OVER w AS valid_to
FROM moves
WINDOW w AS (PARTITION BY customer_id ORDER BY export_date)
