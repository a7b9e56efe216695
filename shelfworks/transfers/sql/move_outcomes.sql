SELECT seq, from_store_id, to_store_id, isbn, quantity, status,
       CASE status WHEN 'insufficient_stock' THEN 'Inte tillräckligt med böcker på lager!' END AS message
FROM {{replayed_requests}}
