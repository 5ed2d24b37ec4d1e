WITH kept AS (
    SELECT *
    FROM service_referrals ANTI JOIN foreign_referral_ids USING (referral_id)
    WHERE form_version = 'Ingested' AND referral_id IS NOT NULL
    QUALIFY count(deleted_at) OVER (PARTITION BY referral_id) = 0
        AND updated_at = max(updated_at) OVER (PARTITION BY referral_id, org_id)
)
SELECT r.referral_id || '_' || r.org_id AS referral_provider_key,
       r.referral_id, r.org_id, routing_org_id, visit_plan_id, created_at, start_date, end_date,
       holder.provider_name, desk.provider_name AS routing_org_name, holder.provider_number, holder.finance_number,
       coordinator_id, coordinator_name, provider_received_at, decision_code, decision, decision_at
FROM kept r
JOIN provider_identities holder ON holder.org_id = r.org_id
JOIN provider_identities desk ON desk.org_id = r.routing_org_id
LEFT JOIN referral_milestones m ON m.referral_id = r.referral_id AND m.org_id = r.org_id
LEFT JOIN referral_routing_handoffs h ON h.referral_id = r.referral_id AND h.org_id = r.org_id
LEFT JOIN referral_coordinators c ON c.referral_id = r.referral_id AND c.org_id = r.routing_org_id
