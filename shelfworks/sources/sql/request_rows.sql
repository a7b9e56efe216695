SELECT DISTINCT * FROM move_requests
