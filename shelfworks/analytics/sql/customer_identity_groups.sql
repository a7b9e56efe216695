WITH RECURSIVE contacts(id, contact) AS (
    SELECT id, lower(trim(email, ' ')) FROM customers WHERE email LIKE '%@%'
    UNION
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers WHERE length(digits) >= 7
),
pairs AS MATERIALIZED (SELECT one.id, other.id AS other_id FROM contacts one JOIN contacts other USING (contact)),
reached(id, origin) AS (
    SELECT id, id FROM customers
    UNION
    SELECT other_id, origin FROM reached JOIN pairs USING (id) WHERE origin < other_id
)
SELECT id AS customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY id
