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
h AS (SELECT publisher_id, epoch(event_time)::BIGINT // 3600 AS hour, count(*) FILTER (custom_track = 'click') AS clicks FROM e GROUP BY ALL),
spine AS (
    SELECT p.publisher_id, s.hour, coalesce(h.clicks, 0) AS clicks
    FROM (SELECT DISTINCT publisher_id FROM h) p
    CROSS JOIN (SELECT unnest(generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h))) AS hour) s
    LEFT JOIN h ON h.publisher_id = p.publisher_id AND h.hour = s.hour
),
m AS (
    SELECT *, median(clicks) OVER w AS median_clicks, count(*) OVER w AS hours_before
    FROM spine WINDOW w AS (PARTITION BY publisher_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT publisher_id, CAST(epoch_ms(hour * 3600000) AS DATE) AS dates, CAST(hour % 24 AS INTEGER) AS hours, clicks, median_clicks
FROM m WHERE hours_before = 24 AND clicks >= 10 AND clicks > 3 * median_clicks
