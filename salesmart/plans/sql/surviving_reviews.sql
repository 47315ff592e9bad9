SELECT review_id, order_id, $number(review_score) AS review_score, review_comment_message,
       review_creation_date, export_date
FROM (
    SELECT * FROM raw_order_reviews
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY export_date, order_id, review_score, review_comment_message,
                 review_creation_date) = 1
)
