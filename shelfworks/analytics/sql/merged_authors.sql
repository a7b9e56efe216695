WITH members AS (
    SELECT author_id, min(author_id) OVER person AS kept_id, count(*) OVER person AS group_size
    FROM {{author_rows}}
    WINDOW person AS (PARTITION BY first_name, last_name, date_of_birth, date_of_death)
    QUALIFY group_size > 1
)
SELECT author_id, kept_id, group_size, count(isbn) AS linked_books,
       count(isbn) FILTER (ids > 1) AS double_counted
FROM (SELECT *, count(*) OVER (PARTITION BY kept_id, isbn) AS ids
      FROM members LEFT JOIN {{author_links}} USING (author_id))
GROUP BY ALL
