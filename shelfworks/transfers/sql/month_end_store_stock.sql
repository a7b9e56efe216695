WITH entries AS MATERIALIZED (
    SELECT store_id, delta, date_trunc('month', requested_at)::DATE AS booked
    FROM {{stock_ledger}} JOIN {{request_rows}} USING (seq)
),
opening AS (SELECT store_id, sum(quantity) AS units FROM {{stock_rows}} GROUP BY store_id)
SELECT store_id, month_start,
       coalesce(sum(delta) FILTER (delta > 0 AND booked = month_start), 0)::BIGINT AS units_in,
       coalesce(-sum(delta) FILTER (delta < 0 AND booked = month_start), 0)::BIGINT AS units_out,
       (coalesce(any_value(units), 0)
        + coalesce(sum(delta) FILTER (booked IS NULL OR booked <= month_start), 0))::BIGINT AS closing_units
FROM (SELECT id AS store_id, unnest((SELECT list(DISTINCT booked) FROM entries)) AS month_start FROM stores)
LEFT JOIN opening USING (store_id)
LEFT JOIN entries USING (store_id)
WHERE month_start IS NOT NULL
GROUP BY store_id, month_start
