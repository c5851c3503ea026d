-- The latest listing (greatest row_index) per job.
SELECT * FROM search QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY row_index DESC) = 1
