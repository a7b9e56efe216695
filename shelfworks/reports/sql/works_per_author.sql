SELECT author_id, count(*) AS editions, count(DISTINCT title) AS titles
FROM {{bibliography}}
GROUP BY author_id
