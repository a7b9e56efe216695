WITH editions AS (
    SELECT isbn, min(isbn) OVER work AS work_isbn, count(*) OVER work AS editions,
           min(release_date) OVER work AS first_release
    FROM (SELECT *, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS plain FROM {{book_rows}})
    JOIN (SELECT isbn, list(author_id ORDER BY author_id) AS writers FROM {{author_links}} GROUP BY isbn)
        USING (isbn)
    WHERE plain != ''
    WINDOW work AS (PARTITION BY plain, writers)
)
SELECT work_isbn, editions, first_release, count(review_id) AS ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT work_isbn, editions, first_release, review_id, rating
      FROM editions LEFT JOIN {{linked_ratings}} USING (isbn))
WHERE editions > 1
GROUP BY ALL
