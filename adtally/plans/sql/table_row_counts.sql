-- Row count of every loaded table.
SELECT 'tracking' AS table_name, count(*) AS records FROM tracking
UNION ALL
SELECT 'job' AS table_name, count(*) AS records FROM job
UNION ALL
SELECT 'job_feed' AS table_name, count(*) AS records FROM job_feed
UNION ALL
SELECT 'campaign' AS table_name, count(*) AS records FROM campaign
UNION ALL
SELECT 'company' AS table_name, count(*) AS records FROM company
UNION ALL
SELECT 'publisher' AS table_name, count(*) AS records FROM publisher
UNION ALL
SELECT 'ad_group' AS table_name, count(*) AS records FROM ad_group
UNION ALL
SELECT 'search' AS table_name, count(*) AS records FROM search
UNION ALL
SELECT 'hourly_report' AS table_name, count(*) AS records FROM hourly_report
