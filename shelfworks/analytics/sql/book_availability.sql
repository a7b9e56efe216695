SELECT isbn AS isbn13, count(store_id) AS store_count, count(DISTINCT city) AS city_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       first(store_id ORDER BY quantity DESC, store_id) AS top_store_id, max(quantity) AS top_quantity
FROM {{book_rows}} LEFT JOIN {{holdings}} USING (isbn)
GROUP BY isbn
