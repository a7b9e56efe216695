SELECT seq, if(destination_exists, 'update', 'insert') AS action FROM {{stock_guard}}
