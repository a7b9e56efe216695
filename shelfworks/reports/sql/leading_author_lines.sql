SELECT concat(first_name, ' ', last_name) AS "Namn",
       age || CASE WHEN date_of_death IS NULL THEN ' år' ELSE ' år (Död)' END AS "Ålder",
       titles AS "Titlar",
       regexp_replace(
           reverse(regexp_replace(reverse(stock_value::DECIMAL(26, 2)::VARCHAR), '(\d{3})\B', '\1,', 'g')),
           '^(-?)(\d\.)', '\10\2') || ':-' AS "Lagervärde (SEK)"
FROM {{stock_per_author}}
ORDER BY stock_value DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST,
         date_of_birth NULLS FIRST, date_of_death NULLS FIRST
LIMIT 10
