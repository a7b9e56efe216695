SELECT * FROM {{check_isbn_length}} UNION ALL SELECT * FROM {{check_rating_range}}
