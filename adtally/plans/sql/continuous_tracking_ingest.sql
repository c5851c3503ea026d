-- Distinct rows with a version-1 UUID key, with their UUID event time and date.
SELECT *, epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT // 10000000)::BIGINT - 12219292800) * 1000) AS event_time, CAST(epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT // 10000000)::BIGINT - 12219292800) * 1000) AS DATE) AS event_date
FROM (SELECT DISTINCT * FROM tracking WHERE coalesce(regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false))
