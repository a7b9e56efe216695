SELECT author_id, name, isbn, title
FROM {{author_links}} JOIN {{author_rows}} USING (author_id) JOIN {{book_rows}} USING (isbn)
