-- Latest decodable event time as fixed-width text.
SELECT strftime(max(epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT // 10000000)::BIGINT - 12219292800) * 1000)), '%Y-%m-%d %H:%M:%S') AS high_water FROM tracking WHERE coalesce(regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
