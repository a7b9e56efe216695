SELECT *, quantity * rounded_price AS line_value
FROM {{stock_rows}} JOIN {{store_rows}} USING (store_id) JOIN {{book_rows}} USING (isbn)
WHERE quantity > 0
