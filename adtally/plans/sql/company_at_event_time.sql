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
), at_once AS (
    SELECT *, min("timestamp") OVER (PARTITION BY job_id) AS earliest
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY job_id, "timestamp" ORDER BY "partition" DESC, "offset" DESC) = 1
), owned AS (
    -- the image in force: the latest one not later than the event, or else the earliest
    SELECT e.*, v.company_id, v.campaign_id AS owned_campaign, v.group_id AS owned_group
    FROM (SELECT e.*, greatest(timezone('UTC', e.event_time), j.earliest) AS moment
          FROM e LEFT JOIN (SELECT job_id, min(earliest) AS earliest FROM at_once GROUP BY job_id) j USING (job_id)) e
    ASOF LEFT JOIN at_once v ON e.job_id = v.job_id AND e.moment >= v."timestamp"
)
SELECT CASE WHEN campaign_id = owned_campaign AND group_id = owned_group THEN company_id END AS company_id,
       CAST(event_time AS DATE) AS dates,
       count(*) FILTER (custom_track = 'click') AS clicks,
       coalesce(sum(bid) FILTER (custom_track = 'click'), 0)::BIGINT AS spend,
       count(*) FILTER (custom_track = 'conversion') AS conversion,
       count(*) FILTER (custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified_application
FROM owned GROUP BY ALL
