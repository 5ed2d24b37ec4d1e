WITH links(link, target) AS (
    VALUES ('timeline_stages.referral_id', 'referral'), ('visit_reports.referral_id', 'referral'),
           ('incident_reports.referral_id', 'referral'), ('service_referrals.org_id', 'organization'),
           ('service_referrals.routing_org_id', 'organization'), ('timeline_stages.user_id', 'user'),
           ('user_assignments.user_id', 'user'), ('incident_reports.approved_by_id', 'user'),
           ('incident_reports.submitted_by_id', 'user'), ('user_assignments.report_version_id', 'version'),
           ('incident_parties.incident_id', 'incident')
), uses(used_by, id) AS (
    SELECT 'timeline_stages.referral_id', referral_id FROM timeline_stages
    UNION ALL SELECT 'visit_reports.referral_id', referral_id FROM visit_reports
    UNION ALL SELECT 'incident_reports.referral_id', referral_id FROM incident_reports
    UNION ALL SELECT 'service_referrals.org_id', org_id FROM service_referrals
    UNION ALL SELECT 'service_referrals.routing_org_id', routing_org_id FROM service_referrals
    UNION ALL SELECT 'timeline_stages.user_id', user_id FROM timeline_stages
    UNION ALL SELECT 'user_assignments.user_id', user_id FROM user_assignments
    UNION ALL SELECT 'incident_reports.approved_by_id', approved_by_id FROM incident_reports
    UNION ALL SELECT 'incident_reports.submitted_by_id', submitted_by_id FROM incident_reports
    UNION ALL SELECT 'user_assignments.report_version_id', report_version_id FROM user_assignments
    UNION ALL SELECT 'incident_parties.incident_id', incident_id FROM incident_parties
), known(kind, known_id) AS (
    SELECT 'referral', referral_id FROM service_referrals
    UNION SELECT 'organization', org_id FROM organizations
    UNION SELECT 'user', user_id FROM staff_users
    UNION SELECT 'version', version_id FROM visit_reports
    UNION SELECT 'incident', incident_id FROM incident_reports
)
SELECT link, count(used_by) AS row_count, count(used_by) - count(id) AS null_rows,
       count(id) - count(known_id) AS orphan_rows, count(DISTINCT id) - count(DISTINCT known_id) AS orphan_ids
FROM links
LEFT JOIN uses ON used_by = link
LEFT JOIN known ON kind = target AND known_id = id
GROUP BY ALL
