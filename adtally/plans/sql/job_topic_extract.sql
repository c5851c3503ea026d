-- Every job row (first poll, last id 0).
SELECT * FROM job WHERE id > 0
