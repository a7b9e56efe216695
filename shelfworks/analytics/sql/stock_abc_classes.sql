SELECT isbn13, stock_value, row_number() OVER ranking AS place,
       sum(stock_value) OVER ranking AS cumulative_value,
       CASE WHEN cumulative_value - stock_value < 0.80 * sum(stock_value) OVER () THEN 'A'
            WHEN cumulative_value - stock_value < 0.95 * sum(stock_value) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (SELECT isbn13, sum(quantity * rounded_price) AS stock_value
      FROM {{stock_rows}} JOIN {{book_rows}} USING (isbn)
      WHERE quantity > 0
      GROUP BY isbn13)
WHERE stock_value > 0
WINDOW ranking AS (ORDER BY stock_value DESC, isbn13)
