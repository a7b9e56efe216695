WITH opening AS (SELECT store_id, title, price, quantity::BIGINT AS quantity FROM {{store_detail_rows}}),
closing AS (
    SELECT store_id, title, price, quantity
    FROM {{store_rows}}
    LEFT JOIN {{move_books_batch}} USING (store_id)
    LEFT JOIN {{book_rows}} USING (isbn)
)
SELECT 'before' AS side, * FROM (FROM opening EXCEPT FROM closing)
UNION ALL
SELECT 'after', * FROM (FROM closing EXCEPT FROM opening)
