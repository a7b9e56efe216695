SELECT * FROM {{stock_rows}} shelf
WHERE quantity IS DISTINCT FROM 0
   OR EXISTS (FROM move_requests WHERE quantity > 0 AND to_store_id = store_id AND isbn = shelf.isbn)
