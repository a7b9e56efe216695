SELECT line_id, statement_id, problem, column_name FROM {{feed_lines}} WHERE problem IS NOT NULL
