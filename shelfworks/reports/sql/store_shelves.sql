SELECT store_id, name, isbn, title, quantity
FROM {{store_rows}}
LEFT JOIN {{stock_rows}} USING (store_id)
LEFT JOIN {{book_rows}} USING (isbn)
