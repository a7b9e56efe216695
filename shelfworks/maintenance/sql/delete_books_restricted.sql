SELECT isbn13,
       (SELECT count(*) FROM {{stock_rows}} WHERE isbn = isbn13) AS stock_rows,
       (SELECT count(*) FROM {{author_links}} WHERE isbn = isbn13) AS author_links,
       (SELECT count(DISTINCT term_id) FROM book_terms WHERE isbn = isbn13) AS term_links,
       (SELECT count(*) FROM {{review_links}} WHERE isbn = isbn13) AS review_links,
       isbn13 NOT IN (SELECT isbn FROM stores_inventory UNION SELECT isbn FROM book_authors
                      UNION SELECT isbn FROM book_terms UNION SELECT isbn FROM book_reviews) AS deleted
FROM (SELECT DISTINCT isbn13 FROM books WHERE release_date < DATE '2015-01-01')
