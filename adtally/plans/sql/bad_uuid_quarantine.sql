-- Rows whose key is not a version-1 UUID.
SELECT create_time, ts, job_id, custom_track FROM tracking WHERE NOT coalesce(regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)
