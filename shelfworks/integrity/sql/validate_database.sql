SELECT table_name, rule, count(*) AS violations
FROM (SELECT * FROM {{row_violations}}
      UNION SELECT table_name, row_key, 'foreign_key' FROM {{check_foreign_key}}
      UNION SELECT table_name, row_key, 'primary_key' FROM {{check_unique_keys}})
GROUP BY ALL
