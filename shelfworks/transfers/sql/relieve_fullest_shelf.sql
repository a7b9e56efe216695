WITH move_requests AS (
    SELECT 0::BIGINT AS seq, store_id AS from_store_id,
           (SELECT min(id) FROM stores WHERE id != store_id) AS to_store_id, isbn, 1 AS quantity
    FROM (FROM stores_inventory WHERE quantity IS NOT NULL ORDER BY quantity DESC, store_id, isbn LIMIT 1)
)
SELECT * FROM {{move_books_batch}}
