-- Per event date: late, early and unreadable stored times against the UUID time.
WITH t AS (
    SELECT epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT // 10000000)::BIGINT - 12219292800) * 1000) AS event_time,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_strptime(replace(substr(ts, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts_time
    FROM tracking WHERE coalesce(regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
), d AS (
    SELECT CAST(event_time AS DATE) AS event_date, date_diff('second', event_time, ts_time) AS delay FROM t
)
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE delay >= 60) AS late_events,
       count(*) FILTER (WHERE delay <= -60) AS early_events,
       count(*) FILTER (WHERE delay IS NULL) AS unreadable_ts,
       CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY event_date
