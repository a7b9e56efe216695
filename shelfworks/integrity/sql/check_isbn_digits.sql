SELECT DISTINCT isbn13, cleaned,
       CASE WHEN NOT regexp_full_match(cleaned, '[0-9]{13}') THEN 'not_13_digits'
            WHEN list_sum([try_cast(cleaned[i] AS INT) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)]) % 10 != 0
                THEN 'bad_check_digit'
            WHEN cleaned != isbn13 THEN 'needs_cleaning'
       END AS problem
FROM (SELECT isbn13, replace(replace(isbn13, '-', ''), ' ', '') AS cleaned FROM books)
WHERE problem IS NOT NULL
