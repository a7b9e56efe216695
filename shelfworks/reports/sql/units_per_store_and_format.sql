SELECT store_id, format, sum(quantity)::BIGINT AS units
FROM {{stock_rows}} LEFT JOIN {{book_rows}} USING (isbn)
GROUP BY ALL
