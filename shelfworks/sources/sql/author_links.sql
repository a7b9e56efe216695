SELECT DISTINCT * FROM book_authors
