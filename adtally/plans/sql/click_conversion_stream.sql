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
known AS (SELECT * FROM e WHERE uid <> '')
SELECT c.create_time AS click_key, x.create_time AS conversion_key, c.job_id, c.uid, c.publisher_id,
       c.event_time AS click_time, x.event_time AS conversion_time
FROM known c JOIN known x ON c.job_id = x.job_id AND c.uid = x.uid
WHERE c.custom_track = 'click' AND x.custom_track = 'conversion'
  AND x.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 7 DAY
