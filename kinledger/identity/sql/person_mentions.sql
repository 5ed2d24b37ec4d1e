SELECT 'referral' AS source, referral_id AS record_id, first_name, last_name
FROM current_referrals JOIN (FROM child_elements UNION ALL BY NAME FROM parent_elements) USING (version_id)
UNION ALL
SELECT 'visit', report_id, first_name, last_name FROM current_reports JOIN attendee_elements USING (version_id)
UNION ALL
SELECT 'incident', party_id, first_name, last_name
FROM incident_parties p LEFT JOIN incident_reports i USING (incident_id)
WHERE p.deleted_at IS NULL AND i.deleted_at IS NULL
