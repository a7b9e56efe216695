SELECT id AS store_id, name, city FROM stores
