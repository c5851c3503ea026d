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
starts AS (
    SELECT job_id, uid, min(event_time) AS start FROM e WHERE uid <> '' AND custom_track = 'click' GROUP BY ALL
),
cases AS (
    SELECT s.job_id, min(a.event_time) AS ended,
           (epoch(coalesce(min(a.event_time), (SELECT max(event_time) FROM e))) - epoch(s.start))::BIGINT // 86400 AS days
    FROM starts s
    LEFT JOIN e a ON a.job_id = s.job_id AND a.uid = s.uid AND a.event_time >= s.start AND a.custom_track IN ('qualified', 'unqualified')
    GROUP BY s.job_id, s.uid, s.start
),
placed AS (
    SELECT l.major_category, c.days::INT AS days, c.ended IS NOT NULL AS applied
    FROM cases c LEFT JOIN (SELECT job_id, arg_max_null(major_category, row_index) AS major_category FROM search GROUP BY job_id) l USING (job_id)
),
ended AS (
    SELECT a.major_category, a.days, count(*) FILTER (b.days >= a.days) AS at_risk,
           count(*) FILTER (b.days = a.days AND b.applied) AS applied
    FROM (SELECT DISTINCT major_category, days FROM placed WHERE applied) a
    JOIN placed b ON a.major_category IS NOT DISTINCT FROM b.major_category
    GROUP BY ALL
)
SELECT *, product(1 - applied / at_risk) OVER (PARTITION BY major_category ORDER BY days) AS waiting_share FROM ended
