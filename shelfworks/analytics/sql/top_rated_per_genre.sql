SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id ORDER BY score DESC, ratings DESC, isbn)::INT AS place,
       isbn, title, ratings, score
FROM {{genre_links}}
JOIN {{book_rows}} USING (isbn)
JOIN (SELECT isbn, count(*) AS ratings, (sum(rating) + 30) / (count(*) + 10) AS score
      FROM {{linked_ratings}} GROUP BY isbn) USING (isbn)
QUALIFY place <= 10
