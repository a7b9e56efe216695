WITH rated AS (FROM {{bibliography}} JOIN {{linked_ratings}} USING (isbn))
SELECT author_id,
       (SELECT count(DISTINCT isbn) FROM rated WHERE rated.author_id = author.author_id) AS rated_books,
       count(review_id) AS ratings, count(DISTINCT customer_id) AS reviewers, avg(rating) AS mean_rating
FROM {{author_rows}} author
LEFT JOIN (SELECT DISTINCT author_id, review_id, customer_id, rating FROM rated) USING (author_id)
GROUP BY author_id
