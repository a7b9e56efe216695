WITH real AS (FROM {{request_rows}} WHERE quantity > 0 AND from_store_id != to_store_id)
SELECT sent.seq, sent.isbn, sent.from_store_id, sent.to_store_id,
       back.seq AS return_seq, least(sent.quantity, back.quantity) AS returned_units
FROM real sent
JOIN real back
  ON back.isbn = sent.isbn
 AND back.from_store_id = sent.to_store_id AND back.to_store_id = sent.from_store_id
 AND back.requested_at > sent.requested_at
 AND back.requested_at <= sent.requested_at + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY sent.seq ORDER BY back.requested_at, back.seq) = 1
