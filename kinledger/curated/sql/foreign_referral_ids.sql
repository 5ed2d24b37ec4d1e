SELECT referral_id FROM service_referrals WHERE referral_id IS NOT NULL
EXCEPT
SELECT referral_id FROM service_referrals SEMI JOIN curated_organizations USING (org_id)
