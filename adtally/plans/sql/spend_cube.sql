-- Accepted events: distinct raw rows with a job, a stored time, one of the four
-- counted types and a version-1 UUID key; event time decoded from the UUID (UTC).
WITH acc AS (
    SELECT DISTINCT *
    FROM tracking
    WHERE job_id IS NOT NULL AND ts IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
),
e AS (
    SELECT create_time, job_id, custom_track, bid, uid,
           coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id,
           coalesce(publisher_id, 0) AS publisher_id,
           epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT
                     // 10000000)::BIGINT - 12219292800) * 1000) AS event_time
    FROM acc
),
-- Job images: JSON objects with a top-level integer id; per id the highest offset wins,
-- or, for an id seen in several partitions, the latest timestamp, then partition, then offset.
m AS (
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
, cells AS (
    SELECT d.company_id, e.campaign_id, e.group_id, CAST(e.event_time AS DATE) AS dates, coalesce(e.bid, 0) AS bid
    FROM e LEFT JOIN dim d ON e.job_id = d.job_id AND e.campaign_id = d.campaign_id AND e.group_id = d.group_id
    WHERE e.custom_track = 'click'
)
SELECT company_id, campaign_id, group_id, dates,
       grouping(company_id) = 1 AS all_companies, grouping(campaign_id) = 1 AS all_campaigns,
       grouping(group_id) = 1 AS all_groups, grouping(dates) = 1 AS all_dates,
       count(*) AS clicks, sum(bid)::BIGINT AS spend
FROM cells GROUP BY CUBE (company_id, campaign_id, group_id, dates)
HAVING count(*) > 0
