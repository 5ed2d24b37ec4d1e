SELECT e.person_id, e.episode_key, e.referral_id, p.report_id, year(removal_date)::INT AS removal_year, e.is_emergent,
       (e.start_date - removal_date)::INT AS start_day, (resolved_date - removal_date)::INT AS resolved_day,
       (v.visit_date - removal_date)::INT AS visit_day, c.modality_code, c.visit_type_code, c.approved_flag
FROM child_referral_episode e
LEFT JOIN (SELECT DISTINCT referral_id, person_id, report_id FROM visit_report_participant) p
       ON p.referral_id = e.referral_id AND p.person_id = e.person_id
LEFT JOIN current_reports v ON v.report_id = p.report_id
LEFT JOIN visit_coded_attributes c ON c.report_id = p.report_id
