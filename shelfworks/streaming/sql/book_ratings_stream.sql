SELECT isbn, count(*) AS ratings, avg(rating) AS mean_rating, max(date_submitted) AS latest_at
FROM {{linked_ratings}} JOIN {{book_rows}} USING (isbn)
GROUP BY isbn
