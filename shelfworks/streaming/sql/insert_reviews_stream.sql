WITH lines AS (
    SELECT *, if(problem IS NULL, try_cast(cell['id'] AS BIGINT), NULL) AS review_id,
           cell['customer_id'] IS NOT NULL
               AND try_cast(cell['customer_id'] AS BIGINT) NOT IN (SELECT id FROM customers) AS orphan
    FROM {{feed_lines}}
    WHERE target_table = 'reviews'
)
SELECT line_id, review_id,
       CASE WHEN problem IS NOT NULL THEN 'unreadable'
            WHEN invalid THEN 'invalid'
            WHEN review_id IN (SELECT id FROM reviews)
              OR EXISTS (FROM lines earlier
                         WHERE earlier.review_id = lines.review_id AND earlier.line_id < lines.line_id
                           AND NOT earlier.invalid AND NOT earlier.orphan) THEN 'duplicate_key'
            WHEN orphan THEN 'orphan'
            ELSE 'inserted'
       END AS status
FROM lines
