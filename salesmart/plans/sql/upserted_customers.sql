SELECT * EXCLUDE (customer_key), false AS is_new FROM stored_customers
UNION ALL
SELECT *, true FROM customer_members ANTI JOIN stored_customers USING (customer_id)
