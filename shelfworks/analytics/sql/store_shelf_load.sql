WITH measured AS (
    SELECT store_id, quantity, if(weight > 0, weight, NULL) AS grams,
           lower(replace(dimensions, ' ', '')) AS size,
           CASE WHEN regexp_full_match(size, '([0-9]+(\.[0-9]+)?[x×]){2}[0-9]+(\.[0-9]+)?(mm|cm)')
                THEN list_product(regexp_extract_all(size, '[0-9.]+')::DOUBLE[])
                     / if(size LIKE '%cm', 1000, 1000000)
           END AS volume
    FROM {{holdings}}
)
SELECT store_id, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * grams) / 1000, 0) AS kilograms,
       coalesce(sum(quantity * volume), 0) AS litres,
       coalesce(sum(quantity) FILTER (grams IS NULL), 0)::BIGINT AS unweighed_units,
       coalesce(sum(quantity) FILTER (volume IS NULL), 0)::BIGINT AS unmeasured_units
FROM {{store_rows}} LEFT JOIN measured USING (store_id)
GROUP BY store_id
