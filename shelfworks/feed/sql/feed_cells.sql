-- One row per line and column of its table, with the text given for it and the rules it breaks.
SELECT *,
       value IS NOT NULL AND NOT CASE
           WHEN column_name IN ('pages', 'edition', 'rating', 'quantity')
               THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL
           WHEN column_name IN ('id', 'customer_id', 'store_id')
               THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
           WHEN column_name IN ('price', 'weight')
               THEN regexp_full_match(value, '-?[0-9]{1,12}(\.[0-9]+)?')
           WHEN column_name = 'release_date'
               THEN length(value) = 10 AND try_cast(value AS DATE)::VARCHAR IS NOT DISTINCT FROM value
           WHEN column_name = 'date_submitted'
               THEN length(value) = 19 AND try_cast(value AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM value
           ELSE true
       END AS misspelt,
       CASE WHEN value IS NULL
                THEN column_name IN ('isbn13', 'title', 'price', 'release_date', 'pages', 'id',
                                     'first_name', 'last_name', 'address', 'rating', 'store_id', 'isbn')
            WHEN column_name = 'rating' THEN try_cast(value AS INT) NOT BETWEEN 0 AND 5
            WHEN column_name = 'isbn13' THEN width != 13
            WHEN column_name = 'isbn' THEN width > 13
            WHEN column_name = 'phone' THEN width > 20
            WHEN column_name = 'format' THEN width > 50
            ELSE column_name IN ('language', 'dimensions', 'first_name', 'last_name', 'email') AND width > 100
       END AS breaks_rule
FROM (
    SELECT line_id, statement_id, target_table, column_name, ordinal,
           list_contains(coalesce(column_names, names), column_name) AS given,
           row_values[list_position(coalesce(column_names, names), column_name)] AS value,
           length(rtrim(value, ' ')) AS width
    FROM (SELECT DISTINCT * FROM insert_feed) JOIN {{feed_columns}} USING (target_table)
)
