SELECT * FROM {{check_unique_keys}}
WHERE table_name IN ('stores', 'catalog_terms', 'authors', 'books', 'customers', 'reviews')
