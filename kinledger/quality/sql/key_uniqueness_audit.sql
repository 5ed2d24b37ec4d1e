SELECT check_name, key_value, count(*) AS row_count
FROM (SELECT 'referral_version' AS check_name, version_id::VARCHAR AS key_value FROM service_referrals
      UNION ALL SELECT 'report_version', version_id::VARCHAR FROM visit_reports
      UNION ALL SELECT 'stage', stage_id::VARCHAR FROM timeline_stages
      UNION ALL SELECT 'incident', incident_id::VARCHAR FROM incident_reports
      UNION ALL SELECT 'party', party_id::VARCHAR FROM incident_parties
      UNION ALL SELECT 'current_referral', referral_id::VARCHAR FROM service_referrals WHERE is_current
      UNION ALL SELECT 'current_report', report_id::VARCHAR FROM visit_reports WHERE is_current
      UNION ALL SELECT 'agency_contract', org_id::VARCHAR FROM org_contracts WHERE contract_owner = 21
      UNION ALL SELECT 'case', case_id FROM case_documents WHERE collection_name = 'cases'
      UNION ALL SELECT 'case_form', case_id FROM assessment_forms)
GROUP BY check_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
