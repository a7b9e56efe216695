SELECT table_name, row_key, 'not_null' AS rule FROM {{check_not_null}}
UNION SELECT table_name, row_key, 'width' FROM {{check_string_width}}
UNION SELECT table_name, row_key, rule FROM {{check_value_rules}}
