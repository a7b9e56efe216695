WITH fans AS (
    SELECT DISTINCT isbn, customer_id
    FROM {{linked_ratings}} JOIN {{book_rows}} USING (isbn)
    WHERE rating >= 4
)
SELECT one.isbn, row_number() OVER (PARTITION BY one.isbn ORDER BY count(*) DESC, other.isbn)::INT AS place,
       other.isbn AS other_isbn, count(*) AS shared_fans
FROM fans one JOIN fans other ON one.customer_id = other.customer_id AND one.isbn != other.isbn
GROUP BY one.isbn, other.isbn
HAVING count(*) >= 2
QUALIFY place <= 5
