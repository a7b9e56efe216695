SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY line_value DESC, isbn)::INT AS place,
       isbn, title, line_value::DECIMAL(38, 2) AS line_value,
       line_value::DOUBLE / sum(line_value) OVER (PARTITION BY store_id) AS value_share
FROM {{holdings}}
WHERE line_value > 0
QUALIFY place <= 5
