SELECT * FROM {{move_books_batch}}
