-- References that point at no row of their target table.
SELECT 'job.campaign_id->campaign' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM campaign)) AS missing FROM (SELECT CAST(campaign_id AS VARCHAR) AS r FROM job)
UNION ALL
SELECT 'job.group_id->ad_group' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM ad_group)) AS missing FROM (SELECT group_id AS r FROM job)
UNION ALL
SELECT 'job.company_id->company' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM company)) AS missing FROM (SELECT company_id AS r FROM job)
UNION ALL
SELECT 'ad_group.campaign_id->campaign' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM campaign)) AS missing FROM (SELECT CAST(campaign_id AS VARCHAR) AS r FROM ad_group)
UNION ALL
SELECT 'ad_group.company_id->company' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM company)) AS missing FROM (SELECT company_id AS r FROM ad_group)
UNION ALL
SELECT 'company.publisher_id->publisher' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM publisher)) AS missing FROM (SELECT publisher_id AS r FROM company)
UNION ALL
SELECT 'tracking.publisher_id->publisher' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM publisher)) AS missing FROM (SELECT publisher_id AS r FROM tracking)
UNION ALL
SELECT 'tracking.job_id->job' AS relation, count(r) AS checked, count(r) FILTER (WHERE r NOT IN (SELECT id AS t FROM job)) AS missing FROM (SELECT job_id AS r FROM tracking)
