SELECT seq, shelf.quantity AS source_quantity,
       coalesce(shelf.quantity >= request.quantity, false) AS enough,
       coalesce(shelf.quantity = request.quantity, false) AS empties_source,
       EXISTS (FROM stores_inventory WHERE store_id = to_store_id AND isbn = request.isbn)
           AS destination_exists
FROM {{request_rows}} request
LEFT JOIN {{stock_rows}} shelf ON shelf.store_id = from_store_id AND shelf.isbn = request.isbn
