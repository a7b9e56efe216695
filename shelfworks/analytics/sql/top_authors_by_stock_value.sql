SELECT row_number() OVER (ORDER BY sum(stock_value) DESC, author_id)::INT AS place,
       author_id, name, sum(stock_value) AS stock_value
FROM {{bibliography}} JOIN {{stock_per_book}} USING (isbn)
WHERE stock_value IS NOT NULL
GROUP BY author_id, name
QUALIFY place <= 100
