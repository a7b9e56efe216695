WITH ledger AS MATERIALIZED {{stock_ledger}},
spells AS (
    SELECT seq AS start_seq, store_id, isbn,
           (SELECT min(seq) FROM ledger refill
            WHERE (refill.store_id, refill.isbn) = (emptied.store_id, emptied.isbn)
              AND refill.delta > 0 AND refill.seq > emptied.seq) AS end_seq
    FROM ledger emptied
    WHERE action = 'delete'
)
SELECT *, (SELECT count(*) FROM {{request_rows}} asked
           WHERE asked.from_store_id = store_id AND asked.isbn = spells.isbn
             AND seq > start_seq AND (end_seq IS NULL OR seq < end_seq)) AS missed_requests
FROM spells
