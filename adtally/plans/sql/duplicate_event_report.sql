-- Keys held by several rows: copies and distinct row versions.
SELECT create_time, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM tracking GROUP BY ALL)
GROUP BY create_time
HAVING sum(n) > 1
