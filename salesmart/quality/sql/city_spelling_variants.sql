WITH spellings AS (
    SELECT customer_state, customer_city, count(*) AS customers,
           trim(regexp_replace(strip_accents(customer_city), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS folded_city
    FROM clean_customers
    WHERE customer_city IS NOT NULL
    GROUP BY customer_state, customer_city
)
SELECT customer_state, customer_city, folded_city,
       first_value(customer_city) OVER (
           PARTITION BY customer_state, folded_city
           ORDER BY customers DESC, customer_city) AS preferred_city,
       customers
FROM spellings
