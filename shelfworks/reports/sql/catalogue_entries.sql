SELECT title, format, dimensions, weight, price, release_date, genres, publishers,
       sum(rating)::BIGINT AS rating_sum, count(rating) AS ratings
FROM {{book_rows}}
LEFT JOIN {{term_lists}} USING (isbn)
LEFT JOIN {{review_links}} USING (isbn)
LEFT JOIN {{review_rows}} USING (review_id)
GROUP BY ALL
