-- Latest write stamp as text, or the sentinel.
SELECT coalesce(strftime(date_trunc('second', timezone('UTC', max(updated_at))), '%Y-%m-%d %H:%M:%S'), '0001-01-01 00:00:00') AS mark
FROM hourly_report
