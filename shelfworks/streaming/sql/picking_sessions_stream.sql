WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY from_store_id ORDER BY requested_at, seq)
                             + INTERVAL 30 MINUTES AS after_pause
    FROM {{request_rows}}
    WHERE from_store_id IS NOT NULL AND requested_at IS NOT NULL
)
SELECT from_store_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY from_store_id ORDER BY requested_at, seq)
                    AS session
      FROM marked)
GROUP BY from_store_id, session
