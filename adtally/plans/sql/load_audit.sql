-- Post-load counts; the reporting table is labelled events.
SELECT 'company' AS table_name, count(*) AS records FROM company
UNION ALL
SELECT 'events' AS table_name, count(*) AS records FROM hourly_report
UNION ALL
SELECT 'job' AS table_name, count(*) AS records FROM job
UNION ALL
SELECT 'campaign' AS table_name, count(*) AS records FROM campaign
