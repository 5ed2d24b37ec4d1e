SELECT referral_id,
       TRY_CAST(regexp_extract(case_number, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS case_id,
       'Region ' || region_code AS region_name,
       TRY_CAST(regexp_replace(office, '[^0-9]', '', 'g') AS BIGINT) AS office_code,
       concat(worker_last_name, ', ', worker_first_name) AS worker_name,
       CASE WHEN referral_reason LIKE '%Re-referral - Parent%' THEN 2
            WHEN referral_reason LIKE '%Emergent 72%' THEN 6
            ELSE (SELECT code FROM text_codes WHERE list_name = 'referral_reason' AND name = referral_reason)
       END AS reason_code,
       list_position(['Unsupervised', 'Monitored'], supervision_level) AS supervision_code,
       list_position(['Parent / Child', 'Sibling'], service_type) AS referral_type_code,
       (SELECT code FROM text_codes WHERE list_name = 'transportation_type' AND name = transportation_type)
           AS transportation_code,
       if(transportation_type IN ('With Transportation', 'Transportation Only'), 1, 0) AS transport_required,
       TRY_CAST(regexp_extract(hours_per_visit, '^ *(\d*\.?\d*) *$', 1) AS DOUBLE) AS visit_hours
FROM current_referrals
WHERE form_version = 'Ingested'
