SELECT * FROM {{store_inventory_summary}}
