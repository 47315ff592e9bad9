WITH median AS (
    SELECT review_score AS score FROM surviving_reviews
    WHERE review_score IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY review_score) = (count(*) OVER () + 1) // 2
)
SELECT * REPLACE (coalesce(review_score, (SELECT score FROM median)) AS review_score)
FROM surviving_reviews
