SELECT DISTINCT * FROM books
