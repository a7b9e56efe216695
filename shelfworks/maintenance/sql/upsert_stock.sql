WITH deliveries AS (
    SELECT to_store_id AS store_id, isbn, sum(quantity)::BIGINT AS delivered
    FROM {{request_rows}}
    WHERE quantity > 0 AND to_store_id IN (SELECT id FROM stores) AND isbn IN (SELECT isbn13 FROM books)
    GROUP BY ALL
)
SELECT store_id, isbn, quantity + coalesce(delivered, 0) AS quantity,
       if(delivered IS NULL, 'kept', 'updated') AS action
FROM {{stock_rows}} LEFT JOIN deliveries USING (store_id, isbn)
UNION ALL
SELECT store_id, isbn, delivered, 'inserted'
FROM deliveries ANTI JOIN stores_inventory USING (store_id, isbn)
