SELECT store_id, isbn, quantity, price, (quantity * rounded_price)::DECIMAL(38, 2) AS line_value
FROM {{stock_rows}} LEFT JOIN {{book_rows}} USING (isbn)
