WITH cells AS MATERIALIZED (FROM {{feed_cells}} WHERE target_table = 'books' AND given),
applied AS (
    SELECT line_id, cell['isbn13'] AS isbn13
    FROM {{feed_lines}}
    WHERE target_table = 'books' AND problem IS NULL AND cell['isbn13'] IS NOT NULL
      AND line_id NOT IN (SELECT line_id FROM cells WHERE breaks_rule)
    QUALIFY cell['isbn13'] IN (SELECT isbn13 FROM books)
         OR bool_or(NOT invalid) OVER (PARTITION BY cell['isbn13'] ORDER BY line_id)
),
changes AS (
    SELECT isbn13, max(lines) AS lines, map_from_entries(list((column_name, value))) AS new
    FROM (SELECT isbn13, column_name, last(value ORDER BY line_id) AS value, count(*) AS lines
          FROM applied JOIN cells USING (line_id) GROUP BY ALL)
    GROUP BY isbn13
)
SELECT isbn13,
       if(map_contains(new, 'title'), new['title'], title) AS title,
       if(map_contains(new, 'language'), new['language'], language) AS language,
       if(map_contains(new, 'price'), new['price']::DOUBLE, price) AS price,
       if(map_contains(new, 'release_date'), new['release_date']::DATE, release_date) AS release_date,
       if(map_contains(new, 'pages'), new['pages']::INT, pages) AS pages,
       if(map_contains(new, 'edition'), new['edition']::INT, edition) AS edition,
       if(map_contains(new, 'format'), new['format'], format) AS format,
       if(map_contains(new, 'dimensions'), new['dimensions'], dimensions) AS dimensions,
       if(map_contains(new, 'weight'), new['weight']::DOUBLE, weight) AS weight,
       coalesce(lines, 0) AS lines_applied
FROM {{book_rows}} FULL JOIN changes USING (isbn13)
