SELECT from_store_id, to_store_id, count(*) AS requests, count(*) FILTER (status = 'moved') AS moved,
       coalesce(sum(quantity) FILTER (status = 'moved'), 0)::BIGINT AS moved_units,
       coalesce(sum(quantity * rounded_price) FILTER (status = 'moved'), 0) AS moved_value
FROM {{replayed_requests}} LEFT JOIN {{book_rows}} USING (isbn)
WHERE from_store_id IS NOT NULL AND to_store_id IS NOT NULL
GROUP BY ALL
