SELECT 'child_referral_episode' AS dataset, count(*) AS row_count FROM child_referral_episode
UNION ALL SELECT 'child_removal_episode', count(*) FROM child_removal_episode
UNION ALL SELECT 'child_removal_supervision_level', count(*) FROM child_removal_supervision_level
UNION ALL SELECT 'provider_directory', count(*) FROM provider_directory
UNION ALL SELECT 'provider_county_lookup', count(*) FROM provider_county_lookup
UNION ALL SELECT 'provider_office_lookup', count(*) FROM provider_office_lookup
UNION ALL SELECT 'provider_region_lookup', count(*) FROM provider_region_lookup
UNION ALL SELECT 'visitation_referral', count(*) FROM visitation_referral
UNION ALL SELECT 'visitation_referral_participant', count(*) FROM visitation_referral_participant
UNION ALL SELECT 'visitation_referral_provider', count(*) FROM visitation_referral_provider
UNION ALL SELECT 'visitation_referral_action_log', count(*) FROM visitation_referral_action_log
UNION ALL SELECT 'visit_report_detail', count(*) FROM visit_report_detail
UNION ALL SELECT 'visit_report_participant', count(*) FROM visit_report_participant
UNION ALL SELECT 'transport_detail', count(*) FROM transport_detail
UNION ALL SELECT 'incident_report_detail', count(*) FROM incident_report_detail
UNION ALL SELECT 'incident_report_actions', count(*) FROM incident_report_actions
UNION ALL SELECT 'incident_report_participant', count(*) FROM incident_report_participant
