SELECT store_id, count(isbn) AS titles, count(quantity) AS counted_titles
FROM {{store_rows}} LEFT JOIN {{stock_rows}} USING (store_id)
GROUP BY store_id
