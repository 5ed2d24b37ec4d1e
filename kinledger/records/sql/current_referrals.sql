SELECT *
FROM service_referrals
WHERE is_current AND deleted_at IS NULL AND referral_id IS NOT NULL
QUALIFY version_id = max(version_id) OVER (PARTITION BY referral_id)
