SELECT referral_id, org_id, count(version_id) AS version_count, count(stage_id) AS step_count
FROM (SELECT referral_id, org_id, version_id FROM service_referrals
      UNION ALL BY NAME
      SELECT referral_id, org_id, stage_id FROM timeline_stages)
WHERE referral_id IS NOT NULL AND org_id IS NOT NULL
GROUP BY referral_id, org_id
HAVING version_count = 0 OR step_count = 0
