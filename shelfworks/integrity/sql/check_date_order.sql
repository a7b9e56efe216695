SELECT * FROM (
    SELECT 'authors' AS table_name, id::VARCHAR AS row_key,
           'date_of_death before date_of_birth' AS problem,
           date_of_death AS found, date_of_birth AS earliest
    FROM authors
    UNION
    SELECT 'book_authors', isbn || '|' || author_id, 'release_date before date_of_birth',
           release_date, date_of_birth
    FROM book_authors JOIN books ON isbn13 = isbn JOIN authors ON id = author_id
    UNION
    SELECT 'book_reviews', isbn || '|' || review_id, 'date_submitted before release_date',
           date_submitted::DATE, release_date
    FROM book_reviews JOIN books ON isbn13 = isbn JOIN reviews ON id = review_id
)
WHERE found < earliest
