-- Job images: JSON objects with a top-level integer id; per id the highest offset wins,
-- or, for an id seen in several partitions, the latest timestamp, then partition, then offset.
WITH m AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS v FROM job_feed
), valid AS (
    SELECT "partition", "offset", "timestamp",
           CAST(json_extract(v, '$.id') AS BIGINT) AS job_id,
           CASE WHEN json_type(v, '$.company_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.company_id') AS BIGINT) END AS company_id,
           CASE WHEN json_type(v, '$.campaign_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.campaign_id') AS BIGINT) END AS campaign_id,
           CASE WHEN json_type(v, '$.group_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.group_id') AS BIGINT) END AS group_id
    FROM m
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
), spread AS (
    SELECT *, min("partition") OVER (PARTITION BY job_id) <> max("partition") OVER (PARTITION BY job_id) AS multi FROM valid
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY job_id
        ORDER BY CASE WHEN multi THEN epoch_us("timestamp") ELSE 0 END DESC,
                 CASE WHEN multi THEN "partition" ELSE 0 END DESC,
                 "offset" DESC) AS rn
    FROM spread
), dim AS (
    SELECT job_id, company_id, campaign_id, group_id FROM ranked WHERE rn = 1
)
SELECT r.* REPLACE (coalesce(r.company_id, d.company_id) AS company_id)
FROM hourly_report r LEFT JOIN dim d ON d.job_id = r.job_id AND d.campaign_id = r.campaign_id AND d.group_id = r.group_id
