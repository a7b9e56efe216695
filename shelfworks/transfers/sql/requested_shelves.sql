SELECT * FROM {{stock_rows}} shelf
WHERE EXISTS (FROM move_requests WHERE from_store_id = store_id AND isbn = shelf.isbn)
