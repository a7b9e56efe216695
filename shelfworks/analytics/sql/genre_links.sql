SELECT isbn, term_id AS genre_id FROM {{term_links}} WHERE kind = 'genre'
