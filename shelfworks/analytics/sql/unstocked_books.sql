SELECT isbn13, title,
       CASE WHEN isbn13 NOT IN (SELECT isbn FROM stores_inventory) THEN 'never_listed'
            WHEN isbn13 IN (SELECT isbn FROM stores_inventory WHERE quantity IS NULL) THEN 'uncounted'
            ELSE 'sold_out'
       END AS stock_state,
       (SELECT count(*) FROM {{request_rows}} WHERE isbn = isbn13) AS requests,
       (SELECT count(*) FROM {{review_links}} WHERE isbn = isbn13) AS review_links
FROM {{book_rows}}
WHERE isbn13 NOT IN (SELECT isbn FROM stores_inventory WHERE quantity > 0)
