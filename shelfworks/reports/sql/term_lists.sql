SELECT isbn,
       string_agg(name, ', ' ORDER BY term_id) FILTER (kind = 'genre') AS genres,
       string_agg(name, ', ' ORDER BY term_id) FILTER (kind = 'publisher') AS publishers
FROM {{term_links}}
GROUP BY isbn
