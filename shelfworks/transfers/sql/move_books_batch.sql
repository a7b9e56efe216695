SELECT shelf.store AS store_id, isbn, shelf.held AS quantity
FROM (SELECT isbn, unnest(arg_max(shelves, turn)) AS shelf FROM {{transfer_replay}} GROUP BY isbn)
