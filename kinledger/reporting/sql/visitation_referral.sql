SELECT r.referral_id, r.org_id, routing_org_id, visit_plan_id, region_code, office, worker_id, referral_reason,
       created_at, start_date, end_date, intake_date, intake_hours, supervision_level, visit_frequency, service_type,
       transportation_type, coded.* EXCLUDE (referral_id),
       holder.provider_name, desk.provider_name AS routing_org_name, holder.provider_number, holder.finance_number,
       if(routing_org_id BETWEEN 339 AND 343, 1, 0) AS is_emergent,
       coordinator_id, coordinator_name, provider_received_at, decision_code, decision, decision_at,
       if(decision_code = 1, 1, 0) AS is_accepted,
       schedule_attempts, first_confirmed_date, last_confirmed_date, first_scheduled_date, provider_resolved_date,
       least(provider_resolved_date, end_date) AS closed_date,
       kin.* EXCLUDE (referral_id), visits.* EXCLUDE (referral_id)
FROM current_referrals r
JOIN referral_coded_attributes coded ON coded.referral_id = r.referral_id
JOIN provider_identities holder ON holder.org_id = r.org_id
JOIN provider_identities desk ON desk.org_id = r.routing_org_id
LEFT JOIN referral_family_summary kin ON kin.referral_id = r.referral_id
LEFT JOIN referral_visit_counts visits ON visits.referral_id = r.referral_id
LEFT JOIN referral_milestones m ON m.referral_id = r.referral_id AND m.org_id = r.org_id
LEFT JOIN referral_routing_handoffs h ON h.referral_id = r.referral_id AND h.org_id = r.org_id
LEFT JOIN referral_coordinators c ON c.referral_id = r.referral_id AND c.org_id = r.routing_org_id
WHERE r.referral_id NOT IN (FROM foreign_referral_ids)
  AND NOT EXISTS (FROM service_referrals v WHERE v.referral_id = r.referral_id AND v.deleted_at IS NOT NULL)
