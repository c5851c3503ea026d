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
, acc AS (
    SELECT DISTINCT *
    FROM tracking
    WHERE job_id IS NOT NULL AND ts IS NOT NULL
      AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      AND regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
),
e AS (
    SELECT job_id, custom_track, bid, uid,
           coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id,
           coalesce(publisher_id, 0) AS publisher_id,
           epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT
                     // 10000000)::BIGINT - 12219292800) * 1000) AS event_time
    FROM acc
),
ev AS (
    SELECT *, CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
           CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) END AS click_bid
    FROM e
), h AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           CAST(coalesce(sum(click_bid), 0) AS BIGINT) AS spend_hour,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application
    FROM ev GROUP BY ALL
), enriched AS (
    SELECT h.*, d.company_id FROM h LEFT JOIN dim d
      ON h.job_id = d.job_id AND h.campaign_id = d.campaign_id AND h.group_id = d.group_id
)
SELECT company_id, dates, hours,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend_hour) AS BIGINT) AS spend,
       CAST(sum(conversion) AS BIGINT) AS conversion,
       CAST(sum(qualified_application) AS BIGINT) AS qualified_application,
       CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application
FROM enriched GROUP BY ALL
