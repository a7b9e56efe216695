SELECT table_name, row_key, column_name
FROM {{stored_cells}}
WHERE value IS NULL
  AND column_name IN ('id', 'isbn13', 'isbn', 'store_id', 'author_id', 'term_id', 'review_id',
                      'first_name', 'last_name', 'date_of_birth', 'title', 'price', 'release_date',
                      'pages', 'name', 'address', 'kind', 'rating')
