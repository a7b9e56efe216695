SELECT DISTINCT table_name, row_key, copies FROM {{stored_cells}} WHERE copies > 1
