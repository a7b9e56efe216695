WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY author_id) AS share,
           count(DISTINCT author_id) OVER () AS size
    FROM {{coauthor_pairs}}
),
scores(iteration, author_id, score) AS (
    SELECT DISTINCT 0, author_id, 1 / size FROM pairs
    UNION ALL
    SELECT iteration + 1, other_id, 0.15::DOUBLE / size + 0.85 * sum(score * share)
    FROM scores JOIN pairs USING (author_id)
    WHERE iteration < 20
    GROUP BY iteration, other_id, size
)
SELECT author_id, score FROM scores WHERE iteration = 20
