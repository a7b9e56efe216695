-- Each stocked book's shelves at the start (turn 0) and after each of its requests.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY seq) AS turn,
           coalesce(to_store_id IN (SELECT id FROM stores), false) AS known
    FROM {{request_rows}}
),
replay AS (
    SELECT isbn, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS status,
           NULL::BIGINT AS source_before, NULL::BIGINT AS destination_before,
           list({store: store_id, held: quantity::BIGINT}) AS shelves
    FROM {{stock_rows}}
    GROUP BY isbn
    UNION ALL
    SELECT isbn, turn, seq, verdict, giver.held, taker.held,
           CASE WHEN verdict != 'moved' THEN shelves
                ELSE [s FOR s IN shelves IF s.store NOT IN (from_store_id, to_store_id)]
                     || [{store: to_store_id, held: coalesce(taker.held, 0) + quantity}]
                     || if(giver.held = quantity, [], [{store: from_store_id, held: giver.held - quantity}])
           END
    FROM (
        SELECT *, CASE WHEN NOT coalesce(giver.held >= quantity, false) THEN 'insufficient_stock'
                       WHEN quantity <= 0 THEN 'invalid_quantity'
                       WHEN from_store_id = to_store_id THEN 'same_store'
                       WHEN NOT known THEN 'unknown_store'
                       WHEN taker.store IS NOT NULL AND taker.held IS NULL THEN 'null_destination'
                       ELSE 'moved'
                  END AS verdict
        FROM (SELECT queue.*, shelves,
                     [s FOR s IN shelves IF s.store = from_store_id][1] AS giver,
                     [s FOR s IN shelves IF s.store = to_store_id][1] AS taker
              FROM replay JOIN queue ON queue.isbn = replay.isbn AND queue.turn = replay.turn + 1)
    )
)
SELECT * FROM replay
