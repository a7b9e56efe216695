SELECT request.*, coalesce(status, 'insufficient_stock') AS status, source_before, destination_before
FROM {{request_rows}} request LEFT JOIN {{transfer_replay}} USING (seq)
