SELECT *,
       report_type IN ('Parent', 'Sibling') AS is_attended,
       report_type = 'Missed-no-show' AS is_missed,
       TRY_CAST(regexp_extract(start_time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIME) AS starts,
       TRY_CAST(regexp_extract(end_time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIME) AS ends
FROM visit_reports
WHERE is_current AND deleted_at IS NULL AND report_id IS NOT NULL
QUALIFY version_id = max(version_id) OVER (PARTITION BY report_id)
