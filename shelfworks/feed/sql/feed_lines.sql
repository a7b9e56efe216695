-- One row per line, with its problem, if any, and its texts by column name.
SELECT line_id, statement_id, target_table, cell, invalid,
       CASE WHEN names IS NULL THEN 'unknown_table'
            WHEN len([n FOR n IN names IF list_contains(column_names, n)]) != len(column_names)
                THEN 'bad_columns'
            WHEN len(row_values) IS DISTINCT FROM len(coalesce(column_names, names)) THEN 'wrong_count'
            WHEN first_misspelt IS NOT NULL THEN 'bad_value'
       END AS problem,
       if(problem = 'bad_value', first_misspelt, NULL) AS column_name
FROM (SELECT DISTINCT * FROM insert_feed)
LEFT JOIN (
    SELECT line_id, list(column_name) AS names, map_from_entries(list((column_name, value))) AS cell,
           arg_min(column_name, ordinal) FILTER (misspelt) AS first_misspelt,
           bool_or(breaks_rule) AS invalid
    FROM {{feed_cells}}
    GROUP BY line_id
) USING (line_id)
