WITH RECURSIVE records AS (
    SELECT DISTINCT customer_id, customer_unique_id AS buyer FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.buyer, b.buyer AS other FROM records a JOIN records b USING (customer_id)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.buyer, links.other FROM reached JOIN links ON links.buyer = reached.other
)
SELECT buyer AS customer_unique_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY buyer
