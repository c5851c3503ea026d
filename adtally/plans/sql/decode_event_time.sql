-- Rows with a version-1 UUID key, event time decoded from the UUID (UTC, whole seconds).
SELECT create_time, epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT // 10000000)::BIGINT - 12219292800) * 1000) AS event_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM tracking WHERE coalesce(regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
