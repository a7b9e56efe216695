SELECT DISTINCT *, id AS review_id FROM reviews
