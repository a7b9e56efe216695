SELECT first_name, last_name, date_of_birth, date_of_death,
       count(DISTINCT isbn) AS titles,
       sum(quantity * rounded_price) AS stock_value,
       date_diff('year', date_of_birth, coalesce(date_of_death, DATE '2024-06-01'))::INT AS age
FROM {{stock_rows}}
JOIN {{book_rows}} USING (isbn)
JOIN {{author_links}} USING (isbn)
JOIN {{author_rows}} USING (author_id)
GROUP BY ALL
