SELECT author_id, CASE WHEN date_of_death IS NULL THEN 'living' ELSE 'dead' END AS status
FROM {{author_rows}}
