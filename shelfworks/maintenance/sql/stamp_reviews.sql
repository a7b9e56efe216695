SELECT id, coalesce(date_submitted, TIMESTAMP '2024-06-01') AS date_submitted,
       date_submitted IS NULL AS stamped
FROM {{review_rows}}
