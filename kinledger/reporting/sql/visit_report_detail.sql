SELECT report_id, referral_id, case_number, state, location_type, visit_type,
       milestones.* EXCLUDE (report_id), referral.* EXCLUDE (referral_id), supervisor.* EXCLUDE (report_id),
       coded.* EXCLUDE (report_id), parent_missed, any_missed, observed.* EXCLUDE (report_id),
       travel_miles, travel_minutes, outcome_code, outcome
FROM live_reports
LEFT JOIN visit_provider_milestones milestones USING (report_id)
LEFT JOIN visit_supervisors supervisor USING (report_id)
LEFT JOIN visit_coded_attributes coded USING (report_id)
LEFT JOIN visit_attendance_flags USING (report_id)
LEFT JOIN visit_observation_flags observed USING (report_id)
LEFT JOIN visit_transport_totals USING (report_id)
LEFT JOIN referral_outcome_precedence USING (referral_id)
LEFT JOIN (SELECT DISTINCT referral_id, region_code, region_name, office_code, office, worker_id, worker_name,
                           parent_count, child_count
           FROM visitation_referral) referral USING (referral_id)
