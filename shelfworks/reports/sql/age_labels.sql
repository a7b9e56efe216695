SELECT author_id, age || CASE WHEN date_of_death IS NULL THEN ' år' ELSE ' år (Död)' END AS label
FROM {{author_ages}}
