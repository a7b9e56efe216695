-- Every value of every delivered row, as text.
WITH stored(table_name, row_key, cells) AS (
    SELECT 'stores', id::VARCHAR, to_json(t) FROM stores t
    UNION ALL SELECT 'catalog_terms', id::VARCHAR, to_json(t) FROM catalog_terms t
    UNION ALL SELECT 'authors', id::VARCHAR, to_json(t) FROM authors t
    UNION ALL SELECT 'books', isbn13, to_json(t) FROM books t
    UNION ALL SELECT 'customers', id::VARCHAR, to_json(t) FROM customers t
    UNION ALL SELECT 'reviews', id::VARCHAR, to_json(t) FROM reviews t
    UNION ALL SELECT 'stores_inventory', store_id || '|' || isbn, to_json(t) FROM stores_inventory t
    UNION ALL SELECT 'book_authors', isbn || '|' || author_id, to_json(t) FROM book_authors t
    UNION ALL SELECT 'book_terms', isbn || '|' || term_id, to_json(t) FROM book_terms t
    UNION ALL SELECT 'book_reviews', isbn || '|' || review_id, to_json(t) FROM book_reviews t
)
SELECT table_name, row_key, column_name, cells ->> column_name AS value, count(*) AS copies
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM stored)
GROUP BY ALL
