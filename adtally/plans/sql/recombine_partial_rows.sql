-- Partial report rows merged per hourly grain; mean bid from totals.
WITH r AS (
    SELECT job_id, coalesce(try_strptime(dates, '%Y-%m-%d'), try_strptime(dates, '%d/%m/%Y'))::DATE AS dates,
           hours, publisher_id, campaign_id, group_id, company_id,
           disqualified_application, qualified_application, conversion, clicks, spend_hour
    FROM hourly_report
), m AS (
    SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, max(company_id) AS company_id,
           CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS disqualified_application,
           CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified_application,
           CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversion,
           CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend_hour,
           count(*) AS rows
    FROM r GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
)
-- The mean bid rounds the decimal value of spend / clicks half-up (1.275 gives 1.28).
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, company_id, disqualified_application,
       qualified_application, conversion, clicks, spend_hour,
       CASE WHEN clicks > 0 THEN CAST(round(CAST(spend_hour / clicks AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE 0.0 END AS bid_set, rows
FROM m
