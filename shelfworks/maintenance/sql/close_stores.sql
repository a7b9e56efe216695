WITH closing AS (
    SELECT closes.id AS store_id, min(stays.id) AS successor_id
    FROM stores closes JOIN stores stays USING (name, city)
    WHERE stays.id < closes.id
    GROUP BY closes.id
)
SELECT coalesce(successor_id, store_id) AS store_id, isbn, sum(quantity)::BIGINT AS quantity,
       coalesce(sum(quantity) FILTER (successor_id IS NOT NULL), 0)::BIGINT AS received,
       count(quantity) < count(*) AS recount
FROM {{stock_rows}} LEFT JOIN closing USING (store_id)
GROUP BY 1, 2
