WITH parcels AS (
    SELECT seller_state, customer_state, freight_value, product_weight_g / 1000 AS kg
    FROM described_sales
    WHERE freight_value > 0 AND product_weight_g > 0
), tariffs AS (
    SELECT seller_state, customer_state, count(*) AS items_used,
           regr_intercept(freight_value, kg) AS base_charge,
           regr_slope(freight_value, kg) AS rate_per_kg
    FROM parcels GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT kg) >= 3
)
SELECT tariffs.*, sqrt(avg((freight_value - base_charge - rate_per_kg * kg) ** 2)) AS rmse
FROM tariffs JOIN parcels USING (seller_state, customer_state)
GROUP BY ALL
