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
v AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) AS pause FROM e WHERE uid <> ''),
s AS (SELECT *, sum(CASE WHEN pause IS NULL OR pause > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY uid ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM v)
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track IN ('qualified', 'unqualified')) AS applications, count(DISTINCT job_id) AS jobs
FROM s GROUP BY uid, visit
