SELECT store_id, isbn, regexp_replace(format('{:,}', quantity), '^(-?)(\d)$', '\10\2') || ' st' AS label
FROM {{stock_rows}}
