-- The table and key of every row that breaks no rule and whose parents are loaded.
WITH cells AS MATERIALIZED {{stored_cells}},
refers AS (
    SELECT table_name, row_key, parent_table, value
    FROM cells JOIN (
        VALUES ('customer_id', 'customers'), ('store_id', 'stores'), ('author_id', 'authors'),
               ('term_id', 'catalog_terms'), ('review_id', 'reviews'), ('isbn', 'books')
    ) parents(column_name, parent_table) USING (column_name)
    WHERE value IS NOT NULL
),
sound AS (
    SELECT table_name, row_key FROM cells
    EXCEPT SELECT table_name, row_key FROM {{row_violations}}
    EXCEPT SELECT 'catalog_terms', id::VARCHAR FROM catalog_terms WHERE kind NOT IN ('genre', 'publisher')
),
with_parents AS (
    FROM sound
    EXCEPT SELECT table_name, row_key FROM refers
           ANTI JOIN sound ON sound.table_name = parent_table AND sound.row_key = value
)
FROM with_parents
EXCEPT SELECT table_name, row_key FROM refers
       ANTI JOIN with_parents ON with_parents.table_name = parent_table AND with_parents.row_key = value
