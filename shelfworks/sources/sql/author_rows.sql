SELECT DISTINCT *, id AS author_id, concat(first_name, ' ', last_name) AS name FROM authors
