-- Five latest listings with the smallest job ids.
SELECT * FROM search QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY row_index DESC) = 1
ORDER BY job_id LIMIT 5
