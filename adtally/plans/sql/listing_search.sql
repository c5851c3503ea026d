-- BM25 (k1 = 1.2, b = 0.75) of each distinct job title over the latest listing of each job.
WITH docs AS (
    SELECT job_id, regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT job_id, arg_max_null(title, row_index) AS title, arg_max_null(description, row_index) AS description FROM search GROUP BY job_id)
),
stats AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM docs),
counted AS (
    SELECT job_id, length, word, count(*) AS f
    FROM (SELECT job_id, len(words) AS length, unnest(words) AS word FROM docs) GROUP BY ALL
),
weighed AS (
    SELECT word, job_id, ln(1 + (n - holding + 0.5) / (holding + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS holding FROM counted), stats
),
asked AS (
    SELECT title, unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+'))) AS word
    FROM (SELECT DISTINCT title FROM job WHERE title IS NOT NULL)
),
scored AS (SELECT title, job_id, round(sum(weight), 6) AS score FROM asked JOIN weighed USING (word) GROUP BY ALL)
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY score DESC, job_id))::INT AS rank, job_id, score
FROM scored QUALIFY rank <= 10
