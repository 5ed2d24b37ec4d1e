SELECT person_id || '_' || referral_id AS child_referral_key,
       concat_ws('_', person_id, strftime(removal_date, '%Y%m%d')) AS episode_key,
       referral_id, person_id, i.own_date, if(is_imputed = 1, removal_date, NULL) AS imputed_date, is_imputed,
       start_date, removal_date, resolved_date, first_accepted_date, first_report_id, first_report_date,
       first_report_status, first_visit_id, first_visit_date, modality_code, modality, visitation_ended, is_emergent,
       outcome
FROM child_removal_date_imputation i
JOIN child_referral_roster USING (referral_id, person_id)
JOIN referral_resolution_dates USING (referral_id)
LEFT JOIN child_first_visits USING (referral_id, person_id)
