WITH delivered AS (SELECT DISTINCT table_name, row_key, copies FROM {{stored_cells}})
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
       count(copies) - count(kept) AS rejected, count(kept) AS loaded
FROM unnest(['stores', 'catalog_terms', 'authors', 'books', 'customers', 'reviews',
             'stores_inventory', 'book_authors', 'book_terms', 'book_reviews']) names(table_name)
LEFT JOIN delivered USING (table_name)
LEFT JOIN (SELECT *, true AS kept FROM {{loaded_keys}}) USING (table_name, row_key)
GROUP BY table_name
