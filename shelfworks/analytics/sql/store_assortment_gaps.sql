WITH breadths AS (SELECT isbn, count(*) AS breadth, list(store_id) AS holders FROM {{holdings}} GROUP BY isbn)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY breadth DESC, isbn)::INT AS place,
       isbn, breadth
FROM {{store_rows}} JOIN breadths ON NOT list_contains(holders, store_id)
QUALIFY place <= 10
