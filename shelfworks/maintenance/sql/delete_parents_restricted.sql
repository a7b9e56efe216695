WITH tried(table_name, id) AS (
    SELECT 'authors', id FROM authors
    UNION SELECT 'stores', id FROM stores
    UNION SELECT 'catalog_terms', id FROM catalog_terms
    UNION SELECT 'reviews', id FROM reviews
    UNION SELECT 'customers', id FROM customers
),
children(table_name, id, child) AS (
    SELECT 'authors', author_id, isbn FROM book_authors
    UNION SELECT 'stores', store_id, isbn FROM stores_inventory
    UNION SELECT 'catalog_terms', term_id, isbn FROM book_terms
    UNION SELECT 'reviews', review_id, isbn FROM book_reviews
    UNION SELECT 'customers', customer_id, id::VARCHAR
          FROM reviews SEMI JOIN book_reviews ON review_id = id
)
SELECT table_name, id, count(child) AS child_rows, count(child) = 0 AS deleted
FROM tried LEFT JOIN children USING (table_name, id)
GROUP BY table_name, id
