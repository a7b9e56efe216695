SELECT DISTINCT 'books' AS table_name, isbn13 AS row_key, 'isbn_length' AS rule,
       length(rtrim(isbn13, ' '))::INT AS found
FROM books
WHERE found != 13
