SELECT 'titles_per_author' AS report, count(*) AS row_count FROM {{titles_per_author}}
UNION ALL SELECT 'store_inventory_summary', count(*) FROM {{store_inventory_summary}}
UNION ALL SELECT 'store_inventory_details', count(*) FROM {{store_inventory_details}}
UNION ALL SELECT 'book_summary', count(*) FROM {{book_summary}}
UNION ALL SELECT 'book_review_list', count(*) FROM {{book_review_list}}
