SELECT review_id, date_submitted, date_sub('day', date_submitted, TIMESTAMP '2024-06-01') AS days_old
FROM {{review_rows}}
