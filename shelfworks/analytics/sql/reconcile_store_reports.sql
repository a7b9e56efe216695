SELECT store_id, count(isbn) AS stock_rows, count(*) FILTER (hidden) AS hidden_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity) FILTER (hidden), 0)::BIGINT AS hidden_units,
       coalesce(sum(quantity * rounded_price) FILTER (hidden), 0) AS hidden_value
FROM {{store_rows}}
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY store_id, title, price, quantity) > 1 AS hidden
           FROM {{stock_rows}} LEFT JOIN {{book_rows}} USING (isbn)) USING (store_id)
GROUP BY store_id
