SELECT DISTINCT *, isbn13 AS isbn, price::VARCHAR::DECIMAL(26, 2) AS rounded_price FROM books
