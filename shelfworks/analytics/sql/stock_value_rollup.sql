SELECT CASE grouping(city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city' ELSE 'chain' END AS scope,
       city, store_id, count(DISTINCT isbn) AS titles, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_value), 0) AS stock_value
FROM (SELECT id AS store_id, lower(trim(city, ' ')) AS city FROM stores)
LEFT JOIN {{stock_line_values}} USING (store_id)
GROUP BY ROLLUP (city, store_id)
