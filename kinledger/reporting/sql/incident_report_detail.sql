SELECT incident_id, i.referral_id, narrative, i.created_at AS reported_at, incident_date, office, r.org_id,
       provider_name, o.contact_name AS provider_contact, o.phone AS provider_phone, provider_number,
       concat(worker_first_name, ' ', worker_last_name) AS worker_name, case_number,
       concat(case_first_name, ' ', case_last_name) AS case_name,
       concat(notified_first_name, ' ', notified_last_name) AS notified_name,
       notified_phone, notified_email, notified_by_means,
       concat(s.first_name, ' ', s.last_name) AS submitter_name,
       concat(a.first_name, ' ', a.last_name) AS approver_name,
       approved_at::DATE AS approved_date
FROM incident_reports i
JOIN live_referrals r ON r.referral_id = i.referral_id
JOIN organizations o ON o.org_id = r.org_id
JOIN provider_identities p ON p.org_id = r.org_id
JOIN staff_users s ON s.user_id = submitted_by_id
JOIN staff_users a ON a.user_id = approved_by_id
