WITH RECURSIVE lines AS MATERIALIZED (
    SELECT statement_id, problem, invalid,
           concat_ws('|', target_table, cell['isbn13'], try_cast(cell['id'] AS BIGINT),
                     try_cast(cell['store_id'] AS BIGINT), cell['isbn']) AS key,
           [parent FOR parent IN ['customers|' || try_cast(cell['customer_id'] AS BIGINT),
                                  'stores|' || try_cast(cell['store_id'] AS BIGINT),
                                  'books|' || cell['isbn']] IF parent IS NOT NULL] AS parents
    FROM {{feed_lines}}
),
stored(key) AS MATERIALIZED (
    SELECT 'books|' || isbn13 FROM books
    UNION SELECT 'customers|' || id FROM customers
    UNION SELECT 'reviews|' || id FROM reviews
    UNION SELECT 'stores|' || id FROM stores
    UNION SELECT concat_ws('|', 'stores_inventory', store_id, isbn) FROM stores_inventory
),
missing AS (
    SELECT statement_id, list(key) AS parents
    FROM (SELECT statement_id, unnest(parents) AS key FROM lines) ANTI JOIN stored USING (key)
    GROUP BY statement_id
),
statements AS MATERIALIZED (
    SELECT statement_id, row_number() OVER (ORDER BY statement_id) AS turn, count(*) AS line_count,
           list(key) AS keys, coalesce(any_value(missing.parents), []) AS parents,
           CASE WHEN count(problem) > 0 THEN 'unreadable'
                WHEN bool_or(invalid) THEN 'invalid'
                WHEN count(DISTINCT key) < count(*) OR bool_or(key IN (FROM stored)) THEN 'duplicate_key'
           END AS fault
    FROM lines LEFT JOIN missing USING (statement_id)
    GROUP BY statement_id
),
run(turn, status, inserted) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::VARCHAR[]
    UNION ALL
    SELECT statements.turn,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN list_has_any(inserted, keys) THEN 'duplicate_key'
                WHEN NOT list_has_all(inserted, parents) THEN 'orphan'
                ELSE 'inserted'
           END AS verdict,
           if(verdict = 'inserted', inserted || keys, inserted)
    FROM run JOIN statements ON statements.turn = run.turn + 1
)
SELECT statement_id, line_count, status FROM statements JOIN run USING (turn)
