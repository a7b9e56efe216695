-- The columns of each table that the feed may address, in the table's order.
SELECT target_table, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal, names
FROM (VALUES
    ('books', ['isbn13', 'title', 'language', 'price', 'release_date', 'pages', 'edition', 'format',
               'dimensions', 'weight']),
    ('customers', ['id', 'first_name', 'last_name', 'email', 'address', 'phone']),
    ('reviews', ['id', 'customer_id', 'text', 'rating', 'date_submitted']),
    ('stores_inventory', ['store_id', 'isbn', 'quantity'])
) targets(target_table, names)
