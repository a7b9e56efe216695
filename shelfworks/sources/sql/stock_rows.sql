SELECT DISTINCT * FROM stores_inventory
