SELECT table_name, row_key, column_name,
       CASE WHEN column_name IN ('isbn13', 'isbn') THEN 13
            WHEN column_name = 'postal_code' THEN 6
            WHEN column_name = 'phone' THEN 20
            WHEN column_name = 'format' OR (table_name, column_name) = ('catalog_terms', 'name') THEN 50
            WHEN column_name IN ('first_name', 'last_name', 'language', 'dimensions', 'name', 'city',
                                 'email') THEN 100
       END AS max_length,
       length(rtrim(value, ' '))::INT AS found_length
FROM {{stored_cells}}
WHERE found_length > max_length
