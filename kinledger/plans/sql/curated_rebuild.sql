SELECT 'curated_organizations' AS snapshot, count(*) AS row_count FROM curated_organizations
UNION ALL SELECT 'curated_organization_locations', count(*) FROM curated_organization_locations
UNION ALL SELECT 'curated_service_referrals', count(*) FROM curated_service_referrals
UNION ALL SELECT 'foreign_referral_ids', count(*) FROM foreign_referral_ids
UNION ALL SELECT 'curated_timeline_stages', count(*) FROM curated_timeline_stages
UNION ALL SELECT 'curated_visit_reports', count(*) FROM curated_visit_reports
UNION ALL SELECT 'curated_incident_reports', count(*) FROM curated_incident_reports
UNION ALL SELECT 'curated_incident_parties', count(*) FROM curated_incident_parties
UNION ALL SELECT 'curated_incident_actions', count(*) FROM curated_incident_actions
UNION ALL SELECT 'curated_code_lists', count(*) FROM curated_code_lists
