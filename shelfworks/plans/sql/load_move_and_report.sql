WITH loaded AS MATERIALIZED {{loaded_keys}},
stores AS MATERIALIZED (
    FROM stores SEMI JOIN loaded ON table_name = 'stores' AND row_key = id::VARCHAR
),
stores_inventory AS MATERIALIZED (
    FROM stores_inventory
    SEMI JOIN loaded ON table_name = 'stores_inventory' AND row_key = store_id || '|' || isbn
),
moves AS MATERIALIZED (FROM {{replayed_requests}} WHERE status = 'moved')
SELECT store_id,
       (SELECT count(*) FROM moves WHERE from_store_id = store_id) AS moves_out,
       (SELECT count(*) FROM moves WHERE to_store_id = store_id) AS moves_in,
       count(isbn) AS titles, sum(quantity)::BIGINT AS units,
       sum(quantity * rounded_price) AS stock_value
FROM {{store_rows}}
LEFT JOIN {{move_books_batch}} USING (store_id)
LEFT JOIN {{book_rows}} USING (isbn)
GROUP BY store_id
