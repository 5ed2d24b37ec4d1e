SELECT referral_id, org_id, lag(org_id) OVER history AS previous_org, lag(updated_at) OVER history AS changed_at
FROM service_referrals
WHERE form_version = 'Ingested' AND referral_id IS NOT NULL
WINDOW history AS (PARTITION BY referral_id ORDER BY version_id)
QUALIFY org_id <> previous_org
