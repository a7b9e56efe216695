SELECT seq, from_store_id AS store_id, isbn, source_before AS quantity_before,
       source_before - quantity AS quantity_after
FROM {{replayed_requests}}
WHERE status = 'moved' AND quantity_before >= 3 AND quantity_after < 3
