SELECT DISTINCT *, id AS customer_id, concat(first_name, ' ', last_name) AS name FROM customers
