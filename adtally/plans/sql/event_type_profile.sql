-- Rows per raw event-type value and whether the metrics accept it.
SELECT custom_track, count(*) AS events,
       coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS accepted
FROM tracking GROUP BY custom_track
