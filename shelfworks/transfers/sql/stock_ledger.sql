WITH moves AS (FROM {{replayed_requests}} WHERE status = 'moved')
SELECT seq, from_store_id AS store_id, isbn, -quantity::BIGINT AS delta,
       source_before - quantity AS balance, if(balance = 0, 'delete', 'update') AS action
FROM moves
UNION ALL
SELECT seq, to_store_id, isbn, quantity, coalesce(destination_before, 0) + quantity,
       if(destination_before IS NULL, 'insert', 'update')
FROM moves
