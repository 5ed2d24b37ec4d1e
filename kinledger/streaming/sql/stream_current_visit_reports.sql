SELECT report_id, version_id, referral_id, state, report_type, visit_date, approved_at, version_count
FROM curated_visit_reports
JOIN (SELECT report_id, max(version_id) AS version_id, count(*) AS version_count FROM visit_reports GROUP BY ALL)
    USING (report_id, version_id)
WHERE deleted_at IS NULL
