WITH visits AS (
    SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_unique_id))::DATE
              AS cohort_month
    FROM buyer_orders
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
