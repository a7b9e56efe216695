SELECT line_id, try_cast(cell['store_id'] AS BIGINT) AS store_id, cell['isbn'] AS isbn,
       if(given, try_cast(cell['quantity'] AS INT), 0) AS quantity, NOT given AS defaulted
FROM {{feed_lines}}
JOIN (SELECT line_id, given FROM {{feed_cells}} WHERE column_name = 'quantity') USING (line_id)
WHERE problem IS NULL
