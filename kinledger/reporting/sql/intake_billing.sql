SELECT r.referral_id AS record_id, r.referral_id, intake_date AS service_date, t.provider_id AS payee_id,
       finance_number, rate_id, intake_hours AS hours, NULL::DOUBLE AS miles,
       round(TRY_CAST(intake_hours::VARCHAR AS DECIMAL(27, 15)) * intake_hour_cents)::BIGINT AS amount_cents,
       CASE WHEN finance_number IS NULL THEN 'no_payee' WHEN amount_cents IS NULL THEN 'no_amount' END AS hold_reason,
       CASE WHEN intake_hours <= 0 OR intake_hours > 24 THEN 'implausible_hours'
            WHEN (SELECT routing_org FROM organizations o WHERE o.org_id = t.provider_id) THEN 'routing_payee'
       END AS review_reason,
       date_trunc('month', intake_date)::DATE AS billing_month, provider_name, provider_number,
       visit_plan_id, region_code, r.service_type
FROM live_referrals r
LEFT JOIN provider_tenures t
       ON t.referral_id = r.referral_id AND intake_date + TIME '23:59:59' BETWEEN held_from AND held_until
LEFT JOIN provider_identities payee ON payee.org_id = t.provider_id
LEFT JOIN LATERAL (
    SELECT * FROM billing_rates b
    WHERE b.deleted_at IS NULL AND (b.org_id IS NULL OR b.org_id = t.provider_id)
      AND (b.service_type IS NULL OR b.service_type = r.service_type)
      AND r.intake_date >= b.valid_from AND coalesce(r.intake_date <= b.valid_to, true)
    ORDER BY b.org_id IS NULL, b.service_type IS NULL, b.valid_from DESC, b.rate_id DESC LIMIT 1
) rate ON true
WHERE intake_hours IS NOT NULL
