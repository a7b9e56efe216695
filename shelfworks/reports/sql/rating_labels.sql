SELECT isbn, coalesce((round(10 * sum(rating) / count(rating))::BIGINT * 0.1)::VARCHAR, '-') AS label
FROM {{book_rows}}
LEFT JOIN {{review_links}} USING (isbn)
LEFT JOIN {{review_rows}} USING (review_id)
GROUP BY isbn
