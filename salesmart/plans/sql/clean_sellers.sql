SELECT seller_id, upper(seller_city) AS seller_city, upper(seller_state) AS seller_state,
       export_date
FROM (
    SELECT * FROM raw_sellers
    WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY seller_id ORDER BY export_date, seller_city, seller_state) = 1
)
