SELECT isbn, review_id, customer_id, rating, date_submitted
FROM {{review_links}} JOIN {{review_rows}} USING (review_id)
WHERE rating BETWEEN 0 AND 5
