WITH names AS (
    SELECT customer_state, folded_city AS city, sum(customers)::BIGINT AS customers
    FROM city_spelling_variants
    GROUP BY ALL
)
SELECT customer_state, rare.city AS folded_city, rare.customers,
       common.city AS suggested_city, common.customers AS suggested_customers
FROM names rare JOIN names common USING (customer_state)
-- The names agree up to some position, and again after one letter of either or both is skipped.
WHERE common.customers >= 5 * rare.customers AND list_bool_or([
    left(rare.city, n) = left(common.city, n) AND (
        substr(rare.city, n + 2) IN (substr(common.city, n + 1), substr(common.city, n + 2))
        OR substr(rare.city, n + 1) = substr(common.city, n + 2))
    FOR n IN range(length(rare.city) + 1)])
QUALIFY row_number() OVER (
    PARTITION BY customer_state, rare.city ORDER BY common.customers DESC, common.city) = 1
