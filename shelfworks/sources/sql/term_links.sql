SELECT DISTINCT isbn, term_id, kind, name FROM book_terms JOIN catalog_terms ON id = term_id
