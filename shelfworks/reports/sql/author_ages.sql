SELECT author_id, date_of_birth, date_of_death,
       date_diff('year', date_of_birth, coalesce(date_of_death, DATE '2024-06-01'))::INT AS age
FROM {{author_rows}}
