WITH rated AS (
    SELECT DISTINCT genre_id, review_id, rating, date_trunc('month', date_submitted)::DATE AS month_start
    FROM {{linked_ratings}} JOIN {{genre_links}} USING (isbn)
    WHERE date_submitted IS NOT NULL
)
SELECT DISTINCT genre_id, month_start, count(*) OVER this_month AS ratings,
       avg(rating) OVER this_month AS mean_rating,
       avg(rating) OVER (PARTITION BY genre_id ORDER BY month_start
                         RANGE BETWEEN INTERVAL 2 MONTHS PRECEDING AND CURRENT ROW) AS moving_mean
FROM rated
WINDOW this_month AS (PARTITION BY genre_id, month_start)
