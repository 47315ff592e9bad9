WITH newest AS (
    SELECT customer_id, customer_unique_id AS buyer, upper(customer_city) AS city,
           upper(customer_state) AS state
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY export_date DESC, customer_unique_id, customer_city, customer_state) = 1
), incoming AS (
    SELECT * FROM newest
    WHERE (length(customer_id) > 64 OR length(buyer) > 64
           OR length(city) > 128 OR length(state) > 2) IS NOT TRUE
)
SELECT * EXCLUDE (customer_key), 'unchanged' AS action
FROM stored_customers ANTI JOIN incoming USING (customer_id)
UNION ALL
SELECT i.*,
       CASE WHEN s.customer_key IS NULL THEN 'inserted'
            WHEN (buyer, city, state) IS DISTINCT FROM
                 (customer_unique_id, customer_city, customer_state) THEN 'updated'
            ELSE 'unchanged' END
FROM incoming i LEFT JOIN stored_customers s USING (customer_id)
