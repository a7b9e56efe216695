WITH wanted AS (FROM {{request_rows}} WHERE quantity > 0)
SELECT store_id, isbn, quantity + delta AS quantity, delta
FROM (
    SELECT *, (coalesce((SELECT sum(quantity) FROM wanted WHERE to_store_id = store_id AND isbn = shelf.isbn), 0)
             - coalesce((SELECT sum(quantity) FROM wanted WHERE from_store_id = store_id AND isbn = shelf.isbn), 0)
              )::BIGINT AS delta
    FROM {{stock_rows}} shelf
)
