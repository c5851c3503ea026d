-- publisher with the empty string turned into NULL in every text column.
SELECT id,
       NULLIF(created_by, '') AS created_by,
       NULLIF(created_date, '') AS created_date,
       NULLIF(last_modified_by, '') AS last_modified_by,
       NULLIF(last_modified_date, '') AS last_modified_date,
       is_active,
       NULLIF(publisher_name, '') AS publisher_name,
       NULLIF(email, '') AS email,
       NULLIF(access_token, '') AS access_token,
       publisher_type,
       publisher_status,
       publisher_frequency,
       curency,
       NULLIF(time_zone, '') AS time_zone,
       cpc_increment,
       bid_reading,
       min_bid,
       max_bid,
       NULLIF(countries, '') AS countries,
       NULLIF(data_sharing, '') AS data_sharing
FROM publisher
