-- One-page quality summary of the event log.
WITH d AS (SELECT *, count(*) AS n FROM tracking GROUP BY ALL),
ok AS (
    SELECT *, coalesce(regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false) AS uuid_ok,
           coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS type_ok
    FROM d
),
k AS (SELECT create_time FROM d GROUP BY create_time HAVING count(*) >= 2)
SELECT * FROM (VALUES
    ('rows', (SELECT CAST(sum(n) AS BIGINT) FROM d)),
    ('null_job_id', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d WHERE job_id IS NULL)),
    ('null_ts', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d WHERE ts IS NULL)),
    ('bad_uuid', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM ok WHERE NOT uuid_ok)),
    ('unknown_type', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM ok WHERE NOT type_ok)),
    ('exact_repeats', (SELECT CAST(sum(n) - count(*) AS BIGINT) FROM d)),
    ('reused_keys', (SELECT count(*) FROM k)),
    ('accepted', (SELECT count(*) FROM ok WHERE uuid_ok AND type_ok AND job_id IS NOT NULL AND ts IS NOT NULL))
) AS t("check", records)
