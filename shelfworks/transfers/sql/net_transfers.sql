WITH changes AS (
    SELECT isbn, store_id, sum(quantity) AS surplus
    FROM (FROM {{stock_rows}} UNION ALL SELECT store_id, isbn, -quantity FROM {{move_books_batch}})
    GROUP BY ALL
),
spans AS MATERIALIZED (
    SELECT *, sum(abs(surplus)) OVER queue AS ends_at, ends_at - abs(surplus) AS starts_at
    FROM changes
    WINDOW queue AS (PARTITION BY isbn, sign(surplus) ORDER BY abs(surplus) DESC, store_id)
)
SELECT isbn, donor.store_id AS from_store_id, needy.store_id AS to_store_id,
       (least(donor.ends_at, needy.ends_at) - greatest(donor.starts_at, needy.starts_at))::BIGINT
           AS quantity
FROM spans donor JOIN spans needy USING (isbn)
WHERE donor.surplus > 0 AND needy.surplus < 0 AND quantity > 0
