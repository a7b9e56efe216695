SELECT isbn13, count(rating) AS ratings,
       [count(*) FILTER (rating = 0), count(*) FILTER (rating = 1), count(*) FILTER (rating = 2),
        count(*) FILTER (rating = 3), count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)]
           AS rating_counts,
       avg(rating) AS mean_rating, median(rating) AS median_rating,
       count(rating) FILTER (customer_id IS NULL) AS anonymous
FROM {{book_rows}} LEFT JOIN {{linked_ratings}} USING (isbn)
GROUP BY isbn13
