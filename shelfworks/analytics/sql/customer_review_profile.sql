WITH read AS (SELECT DISTINCT customer_id, isbn FROM {{review_rows}} JOIN book_reviews USING (review_id)),
favourites AS (
    SELECT customer_id, first(genre_id ORDER BY books DESC, genre_id) AS genre_id
    FROM (SELECT customer_id, genre_id, count(*) AS books
          FROM read JOIN {{genre_links}} USING (isbn) GROUP BY ALL)
    GROUP BY customer_id
)
SELECT customer_id, count(review_id) AS review_count,
       (SELECT count(*) FROM read WHERE read.customer_id = customer.customer_id) AS book_count,
       avg(rating) FILTER (rating BETWEEN 0 AND 5) AS mean_rating,
       min(date_submitted) AS first_review_at, max(date_submitted) AS last_review_at,
       any_value(genre_id) AS favourite_genre_id
FROM {{customer_rows}} customer
LEFT JOIN {{review_rows}} USING (customer_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id
