WITH shelved AS (SELECT term_id, isbn FROM {{term_links}} JOIN {{book_rows}} USING (isbn)),
stock AS (
    SELECT term_id, count(*) AS titles, sum(units) AS units, sum(stock_value) AS stock_value
    FROM shelved LEFT JOIN {{stock_per_book}} USING (isbn)
    GROUP BY term_id
),
rated AS (
    SELECT term_id, count(*) AS ratings, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT term_id, review_id, rating FROM shelved JOIN {{linked_ratings}} USING (isbn))
    GROUP BY term_id
)
SELECT term_id, kind, name, coalesce(titles, 0) AS titles, coalesce(units, 0)::BIGINT AS units,
       coalesce(stock_value, 0) AS stock_value, coalesce(ratings, 0) AS ratings, mean_rating
FROM (SELECT id AS term_id, kind, name FROM catalog_terms)
LEFT JOIN stock USING (term_id)
LEFT JOIN rated USING (term_id)
