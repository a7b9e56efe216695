SELECT review_id, customer_id, name AS reviewer, rating
FROM {{review_rows}} JOIN {{customer_rows}} USING (customer_id)
