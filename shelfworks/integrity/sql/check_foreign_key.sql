WITH cells AS {{stored_cells}},
parents(column_name, parent_table) AS (
    VALUES ('customer_id', 'customers'), ('store_id', 'stores'), ('author_id', 'authors'),
           ('term_id', 'catalog_terms'), ('review_id', 'reviews'), ('isbn', 'books')
)
SELECT table_name, row_key, column_name, parent_table, value AS missing_value
FROM cells child JOIN parents USING (column_name)
WHERE value IS NOT NULL
  AND NOT EXISTS (FROM cells parent
                  WHERE parent.table_name = parent_table AND parent.row_key = child.value)
