SELECT isbn, review_id, title, rating, date_submitted, name AS reviewer
FROM {{review_links}}
JOIN {{book_rows}} USING (isbn)
JOIN {{review_rows}} USING (review_id)
JOIN {{customer_rows}} USING (customer_id)
