WITH erased(erased_id) AS (
    SELECT id FROM customers
    EXCEPT SELECT customer_id FROM reviews WHERE date_submitted >= TIMESTAMP '2022-06-01'
)
SELECT DISTINCT id, if(erased_id IS NULL, customer_id, NULL) AS customer_id, text, rating,
       date_submitted, erased_id IS NOT NULL AS anonymised
FROM reviews LEFT JOIN erased ON erased_id = customer_id
