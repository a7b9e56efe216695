SELECT isbn, sum(quantity)::BIGINT AS units, sum(quantity * rounded_price) AS stock_value
FROM {{stock_rows}} JOIN {{book_rows}} USING (isbn)
GROUP BY isbn
