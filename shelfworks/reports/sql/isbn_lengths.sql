SELECT isbn, length(rtrim(isbn, ' '))::INT AS length FROM {{book_rows}}
