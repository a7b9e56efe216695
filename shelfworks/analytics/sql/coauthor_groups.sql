WITH RECURSIVE pairs AS MATERIALIZED {{coauthor_pairs}},
reached(author_id, origin) AS (
    SELECT author_id, author_id FROM {{author_rows}}
    WHERE author_id NOT IN (SELECT author_id FROM pairs WHERE other_id < author_id)
    UNION
    SELECT other_id, origin FROM reached JOIN pairs USING (author_id) WHERE origin < other_id
)
SELECT author_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM pairs WHERE pairs.author_id = reached.author_id) AS coauthors
FROM reached
GROUP BY author_id
