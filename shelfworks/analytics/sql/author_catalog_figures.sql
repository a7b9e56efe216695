WITH credits AS (
    SELECT author_id, isbn, stocked.isbn AS stocked_isbn, stock_value,
           count(*) OVER (PARTITION BY isbn) AS writers
    FROM {{bibliography}} LEFT JOIN {{stock_per_book}} stocked USING (isbn)
)
SELECT author_id,
       (year(last_day) - year(date_of_birth)
        - (strftime(last_day, '%m%d') < strftime(date_of_birth, '%m%d'))::INT)::INT AS age,
       count(isbn) AS titles, count(stocked_isbn) AS stocked_titles,
       coalesce(sum(stock_value), 0) AS stock_value,
       coalesce(sum(stock_value::DOUBLE / writers), 0) AS shared_value
FROM (SELECT *, coalesce(date_of_death, DATE '2024-06-01') AS last_day FROM {{author_rows}})
LEFT JOIN credits USING (author_id)
GROUP BY author_id, age
