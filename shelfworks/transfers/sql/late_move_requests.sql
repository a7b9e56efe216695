SELECT seq, from_store_id, requested_at,
       max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark,
       date_sub('hour', requested_at, high_mark) AS hours_late
FROM {{request_rows}}
QUALIFY requested_at + INTERVAL 24 HOURS < high_mark
