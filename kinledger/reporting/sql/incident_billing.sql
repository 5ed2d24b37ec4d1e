SELECT incident_id AS record_id, r.referral_id, incident_date AS service_date, t.provider_id AS payee_id,
       finance_number, rate_id, NULL::DOUBLE AS hours, NULL::DOUBLE AS miles, incident_cents::BIGINT AS amount_cents,
       CASE WHEN approved_at IS NULL THEN 'unapproved'
            WHEN duplicate_of IS NOT NULL THEN 'duplicate'
            WHEN finance_number IS NULL THEN 'no_payee'
            WHEN amount_cents IS NULL THEN 'no_amount' END AS hold_reason,
       if((SELECT routing_org FROM organizations o WHERE o.org_id = t.provider_id), 'routing_payee', NULL)
           AS review_reason,
       date_trunc('month', incident_date)::DATE AS billing_month, provider_name, provider_number,
       visit_plan_id, region_code, r.service_type, approved_at::DATE AS approved_date, duplicate_of
FROM incident_reports i
JOIN live_referrals r ON r.referral_id = i.referral_id
LEFT JOIN provider_tenures t ON t.referral_id = i.referral_id AND i.created_at BETWEEN held_from AND held_until
LEFT JOIN provider_identities payee ON payee.org_id = t.provider_id
LEFT JOIN LATERAL (
    SELECT min(same.incident_id) AS duplicate_of FROM incident_reports same
    WHERE same.deleted_at IS NULL AND same.approved_at IS NOT NULL AND same.incident_id < i.incident_id
      AND same.referral_id = i.referral_id AND same.incident_date IS NOT DISTINCT FROM i.incident_date
      AND same.narrative IS NOT DISTINCT FROM i.narrative
) ON true
LEFT JOIN LATERAL (
    SELECT * FROM billing_rates b
    WHERE b.deleted_at IS NULL AND (b.org_id IS NULL OR b.org_id = t.provider_id)
      AND (b.service_type IS NULL OR b.service_type = r.service_type)
      AND i.incident_date >= b.valid_from AND coalesce(i.incident_date <= b.valid_to, true)
    ORDER BY b.org_id IS NULL, b.service_type IS NULL, b.valid_from DESC, b.rate_id DESC LIMIT 1
) rate ON true
WHERE i.deleted_at IS NULL
