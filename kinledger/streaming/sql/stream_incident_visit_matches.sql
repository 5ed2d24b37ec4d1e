SELECT incident_id, i.referral_id, incident_date, count(DISTINCT report_id) AS visit_count,
       min(report_id) AS first_report_id
FROM incident_reports i
LEFT JOIN visit_reports v
       ON v.referral_id = i.referral_id AND visit_date = incident_date AND state = 'approved' AND v.deleted_at IS NULL
WHERE i.deleted_at IS NULL
GROUP BY ALL
