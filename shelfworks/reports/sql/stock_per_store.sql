SELECT store_id, name, count(isbn) AS titles, sum(quantity)::BIGINT AS units,
       sum(line_value) AS stock_value
FROM {{store_rows}} LEFT JOIN {{stock_line_values}} USING (store_id)
GROUP BY ALL
