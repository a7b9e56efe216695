WITH carried AS (
    SELECT store_id, isbn, count(*) OVER (PARTITION BY store_id) AS titles
    FROM {{stock_rows}} JOIN {{store_rows}} USING (store_id)
    WHERE quantity > 0
)
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS jaccard
FROM carried a JOIN carried b ON a.isbn = b.isbn AND a.store_id < b.store_id
GROUP BY a.store_id, b.store_id, a.titles, b.titles
