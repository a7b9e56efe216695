SELECT isbn, count(rating) AS ratings,
       (round(1000000 * sum(rating) / count(rating))::BIGINT * 0.000001)::DECIMAL(16, 6) AS mean_rating
FROM {{book_rows}}
LEFT JOIN {{review_links}} USING (isbn)
LEFT JOIN {{review_rows}} USING (review_id)
GROUP BY isbn
