SELECT seller_id, seller_city, seller_state
FROM clean_sellers
WHERE (length(seller_id) > 64 OR length(seller_city) > 128 OR length(seller_state) > 2) IS NOT TRUE
