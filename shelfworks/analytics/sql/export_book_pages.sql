SELECT isbn13, title,
       coalesce((SELECT list(name ORDER BY author_id) FROM {{bibliography}} WHERE isbn = book.isbn), [])
           AS authors,
       coalesce((SELECT list(name ORDER BY term_id) FROM {{term_links}}
                 WHERE isbn = book.isbn AND kind = 'genre' AND name IS NOT NULL), []) AS genres,
       coalesce((SELECT list(name ORDER BY term_id) FROM {{term_links}}
                 WHERE isbn = book.isbn AND kind = 'publisher' AND name IS NOT NULL), []) AS publishers,
       (SELECT avg(rating) FROM {{linked_ratings}} WHERE isbn = book.isbn) AS mean_rating,
       coalesce((SELECT list(review_id ORDER BY date_submitted DESC NULLS LAST, review_id DESC)[:3]
                 FROM {{review_links}} JOIN {{review_rows}} USING (review_id)
                 WHERE isbn = book.isbn), []) AS latest_review_ids,
       (SELECT count(*) FROM {{stock_rows}} WHERE isbn = book.isbn AND quantity > 0) AS stores_with_stock
FROM {{book_rows}} book
