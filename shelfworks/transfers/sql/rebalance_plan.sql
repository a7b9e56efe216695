-- The n-th copy that a book's donors can spare goes to the n-th gap on its low shelves.
WITH shelves AS (FROM {{stock_rows}} JOIN {{store_rows}} USING (store_id)),
gaps AS (
    SELECT isbn, store_id AS to_store_id,
           row_number() OVER (PARTITION BY isbn ORDER BY quantity, store_id) AS n
    FROM (SELECT *, unnest(range(3 - quantity)) FROM shelves WHERE quantity BETWEEN 0 AND 2)
),
spares AS (
    SELECT isbn, store_id AS from_store_id, quantity - 10 AS spare,
           sum(quantity - 10) OVER (PARTITION BY isbn ORDER BY quantity DESC, store_id) AS last_n
    FROM shelves WHERE quantity > 10
)
SELECT isbn, from_store_id, to_store_id, count(*) AS quantity
FROM gaps JOIN spares USING (isbn)
WHERE n > last_n - spare AND n <= last_n
GROUP BY ALL
