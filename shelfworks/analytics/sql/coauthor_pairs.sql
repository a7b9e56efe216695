WITH known AS (FROM {{author_links}} WHERE author_id IN (SELECT id FROM authors))
SELECT one.author_id, other.author_id AS other_id, count(*) AS weight
FROM known one JOIN known other ON one.isbn = other.isbn AND one.author_id != other.author_id
GROUP BY ALL
