SELECT isbn, title, genres, publishers FROM {{book_rows}} LEFT JOIN {{term_lists}} USING (isbn)
