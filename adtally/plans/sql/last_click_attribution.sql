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
    SELECT job_id, custom_track, bid, uid,
           coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id,
           coalesce(publisher_id, 0) AS publisher_id,
           epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT
                     // 10000000)::BIGINT - 12219292800) * 1000) AS event_time
    FROM acc
),
clicks AS (SELECT job_id, uid, event_time, max(publisher_id) AS publisher_id FROM e WHERE custom_track = 'click' AND uid <> '' GROUP BY ALL),
credited AS (
    SELECT c.publisher_id, CAST(x.event_time AS DATE) AS dates, x.custom_track
    FROM (SELECT * FROM e WHERE custom_track <> 'click') x
    ASOF LEFT JOIN clicks c ON x.job_id = c.job_id AND x.uid = c.uid AND x.event_time >= c.event_time
)
SELECT publisher_id, dates, count(*) FILTER (custom_track = 'conversion') AS conversion,
       count(*) FILTER (custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified_application
FROM credited GROUP BY publisher_id, dates
