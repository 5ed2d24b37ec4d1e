SELECT * FROM named_actions SEMI JOIN incident_report_detail USING (incident_id)
