-- Distinct publisher ids.
SELECT DISTINCT id AS publisher_id FROM publisher
