WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY seq) AS turn,
           coalesce(to_store_id IN (SELECT id FROM stores), false) AS known
    FROM {{request_rows}}
),
replay AS (
    SELECT isbn, 0::BIGINT AS turn, false AS passed, 0 AS lost,
           list({store: store_id, held: quantity::BIGINT}) AS shelves
    FROM {{stock_rows}}
    GROUP BY isbn
    UNION ALL
    SELECT isbn, turn, passes, if(passes AND NOT arrives, quantity, 0),
           CASE WHEN NOT passes THEN shelves
                WHEN NOT arrives THEN debited
                ELSE [s FOR s IN debited IF s.store != to_store_id]
                     || [{store: to_store_id, held: coalesce(taker.held, 0) + quantity}]
           END
    FROM (
        SELECT *, [s FOR s IN debited IF s.store = to_store_id][1] AS taker,
               if(taker['store'] IS NULL, known, taker['held'] IS NOT NULL) AS arrives
        FROM (
            SELECT *, coalesce(supply >= quantity, false) AS passes,
                   [s FOR s IN shelves IF s.store != from_store_id]
                   || if(supply = quantity, [], [{store: from_store_id, held: supply - quantity}]) AS debited
            FROM (SELECT queue.*, shelves, [s.held FOR s IN shelves IF s.store = from_store_id][1] AS supply
                  FROM replay JOIN queue ON queue.isbn = replay.isbn AND queue.turn = replay.turn + 1)
        )
    )
)
SELECT isbn, passed, lost_units,
       coalesce(list_sum([s.held FOR s IN closing]), 0)::BIGINT AS closing_units,
       len([s FOR s IN closing IF s.held < 0]) AS negative_rows
FROM (SELECT isbn, count(*) FILTER (passed) AS passed, sum(lost)::BIGINT AS lost_units,
             arg_max(shelves, turn) AS closing
      FROM replay GROUP BY isbn)
WHERE passed > 0
