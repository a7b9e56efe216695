SELECT store_id, count(isbn) AS titles, sum(quantity)::BIGINT AS units,
       sum(quantity * rounded_price) AS stock_value
FROM {{store_rows}}
LEFT JOIN {{move_books_batch}} USING (store_id)
LEFT JOIN {{book_rows}} USING (isbn)
GROUP BY store_id
