-- Run only when the newest event is later than the newest write.
WITH hw AS (
    SELECT (SELECT max(epoch_ms(((('0x' || lower(substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)))::UBIGINT // 10000000)::BIGINT - 12219292800) * 1000))
        FROM tracking
        WHERE coalesce(regexp_full_match(create_time, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'), false)) AS source_high_water,
           (SELECT date_trunc('second', timezone('UTC', max(updated_at))) FROM hourly_report) AS sink_high_water
)
SELECT source_high_water, sink_high_water,
       source_high_water IS NOT NULL AND (sink_high_water IS NULL OR source_high_water > sink_high_water) AS run
FROM hw
