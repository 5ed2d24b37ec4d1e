SELECT report_id, visit_date + starts AS visit_start, visit_date + ends AS visit_stop,
       CASE WHEN report_type IS NULL THEN NULL WHEN is_missed THEN 3 WHEN is_virtual THEN 1 ELSE 2 END AS modality_code,
       ['Virtual', 'In-person', 'Missed-no-show'][modality_code] AS modality,
       if(is_virtual, 1, 0) AS virtual_flag, 1 - virtual_flag AS in_person_flag,
       (SELECT code FROM text_codes WHERE list_name = 'state' AND name = state) AS status_code,
       if(state = 'approved', 1, 0) AS approved_flag,
       (SELECT code FROM text_codes WHERE list_name = 'location_type' AND name = location_type) AS location_code,
       (SELECT code FROM text_codes WHERE list_name = 'visit_type' AND name = visit_type) AS visit_type_code,
       service_type,
       (SELECT code FROM text_codes WHERE list_name = 'service_type' AND name = service_type) AS service_type_code
FROM current_reports JOIN live_referrals USING (referral_id)
