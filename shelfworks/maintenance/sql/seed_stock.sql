SELECT store_id, isbn,
       (('0x' || md5(concat_ws('|', 42, store_id, isbn))[:15])::BIGINT % 1000)::INT AS quantity
FROM {{stock_rows}}
