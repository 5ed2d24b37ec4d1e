SELECT 'organizations' AS table_name, count(*) AS row_count, count(deleted_at) AS deleted_rows FROM organizations
UNION ALL SELECT 'org_contracts', count(*), 0 FROM org_contracts
UNION ALL SELECT 'code_lists', count(*), count(deleted_at) FROM code_lists
UNION ALL SELECT 'service_referrals', count(*), count(deleted_at) FROM service_referrals
UNION ALL SELECT 'timeline_stages', count(*), count(deleted_at) FROM timeline_stages
UNION ALL SELECT 'visit_reports', count(*), count(deleted_at) FROM visit_reports
UNION ALL SELECT 'incident_reports', count(*), count(deleted_at) FROM incident_reports
UNION ALL SELECT 'incident_parties', count(*), count(deleted_at) FROM incident_parties
