SELECT * FROM incident_parties SEMI JOIN curated_incident_reports USING (incident_id)
