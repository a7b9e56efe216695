SELECT from_store_id, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units
FROM {{request_rows}}
WHERE from_store_id IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ALL
