-- Rows with a job and a stored text time at or after the default mark.
SELECT create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM tracking WHERE job_id IS NOT NULL AND ts IS NOT NULL AND ts >= '2026-03-15 00:00:00'
