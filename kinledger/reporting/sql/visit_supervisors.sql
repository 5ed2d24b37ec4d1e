SELECT DISTINCT ON (report_id)
       report_id, user_id AS supervisor_id, concat(first_name, ' ', last_name) AS supervisor_name
FROM scoped_reports
LEFT JOIN (FROM user_assignments JOIN staff_users USING (user_id)) ON report_version_id = version_id
ORDER BY user_id
