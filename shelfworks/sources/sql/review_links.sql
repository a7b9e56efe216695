SELECT DISTINCT * FROM book_reviews
