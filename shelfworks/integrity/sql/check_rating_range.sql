SELECT DISTINCT 'reviews' AS table_name, id::VARCHAR AS row_key, 'rating_range' AS rule,
       rating AS found
FROM reviews
WHERE rating NOT BETWEEN 0 AND 5
