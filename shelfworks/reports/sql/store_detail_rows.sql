SELECT DISTINCT store_id, name, title, price, quantity
FROM {{store_rows}}
LEFT JOIN stores_inventory USING (store_id)
LEFT JOIN {{book_rows}} USING (isbn)
