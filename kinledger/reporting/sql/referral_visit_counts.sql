SELECT referral_id, count(*) AS report_count, nullif(count(*) FILTER (is_attended), 0) AS attended_count,
       min(visit_date) FILTER (is_attended) AS first_visit_date
FROM current_reports
WHERE state = 'approved' AND referral_id IS NOT NULL
GROUP BY ALL
