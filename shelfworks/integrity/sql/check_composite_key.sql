SELECT * FROM {{check_unique_keys}}
WHERE table_name IN ('stores_inventory', 'book_authors', 'book_terms', 'book_reviews')
