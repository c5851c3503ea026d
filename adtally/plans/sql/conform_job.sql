-- job with the empty string turned into NULL in every text column.
SELECT id,
       NULLIF(created_by, '') AS created_by,
       NULLIF(created_date, '') AS created_date,
       NULLIF(last_modified_by, '') AS last_modified_by,
       NULLIF(last_modified_date, '') AS last_modified_date,
       is_active,
       NULLIF(title, '') AS title,
       NULLIF(description, '') AS description,
       NULLIF(work_schedule, '') AS work_schedule,
       NULLIF(radius_unit, '') AS radius_unit,
       NULLIF(location_state, '') AS location_state,
       NULLIF(location_list, '') AS location_list,
       NULLIF(role_location, '') AS role_location,
       NULLIF(resume_option, '') AS resume_option,
       budget,
       status,
       NULLIF(error, '') AS error,
       template_question_id,
       NULLIF(template_question_name, '') AS template_question_name,
       NULLIF(question_form_description, '') AS question_form_description,
       NULLIF(redirect_url, '') AS redirect_url,
       NULLIF(start_date, '') AS start_date,
       NULLIF(end_date, '') AS end_date,
       NULLIF(close_date, '') AS close_date,
       group_id,
       minor_id,
       campaign_id,
       company_id,
       history_status,
       ref_id
FROM job
