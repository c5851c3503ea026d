-- Ad groups with blank text as NULL and date text parsed to timestamps.
SELECT id,
       NULLIF(created_by, '') AS created_by,
       coalesce(try_strptime(NULLIF(created_date, ''), '%Y-%m-%d %H:%M:%S'), try_strptime(NULLIF(created_date, ''), '%Y-%m-%d %H:%M:%S.%f'), try_strptime(NULLIF(created_date, ''), '%d/%m/%Y %H:%M'), try_strptime(NULLIF(created_date, ''), '%Y-%m-%d')) AS created_date,
       NULLIF(last_modified_by, '') AS last_modified_by,
       coalesce(try_strptime(NULLIF(last_modified_date, ''), '%Y-%m-%d %H:%M:%S'), try_strptime(NULLIF(last_modified_date, ''), '%Y-%m-%d %H:%M:%S.%f'), try_strptime(NULLIF(last_modified_date, ''), '%d/%m/%Y %H:%M'), try_strptime(NULLIF(last_modified_date, ''), '%Y-%m-%d')) AS last_modified_date,
       is_active,
       NULLIF(name, '') AS name,
       budget_group,
       status,
       company_id,
       campaign_id,
       number_of_pacing
FROM ad_group
