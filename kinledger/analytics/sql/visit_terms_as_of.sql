SELECT DISTINCT ON (report_id)
       report_id, v.referral_id, visit_type, r.version_id AS referral_version_id, org_id,
       supervision_level AS ordered_level, supervision_level <> visit_type AS level_differs
FROM current_reports v
LEFT JOIN service_referrals r
       ON r.referral_id = v.referral_id AND r.deleted_at IS NULL AND r.version_created_at::DATE <= visit_date
ORDER BY r.version_created_at DESC, r.version_id DESC
