SELECT referral_id, version_id AS current_version_id,
       CASE WHEN referral_id IN (FROM foreign_referral_ids) THEN 'never_contracted'
            WHEN version_id IS NULL THEN 'no_current_version'
            WHEN form_version IS DISTINCT FROM 'Ingested' THEN 'not_ingested'
            WHEN referral_id IN (SELECT referral_id FROM service_referrals WHERE deleted_at IS NOT NULL)
                THEN 'deleted_version'
            WHEN org_id IN (SELECT org_id FROM organizations) THEN 'unknown_desk'
            ELSE 'unknown_holder' END AS reason
FROM (SELECT referral_id FROM service_referrals WHERE referral_id IS NOT NULL
      EXCEPT
      SELECT referral_id FROM visitation_referral)
LEFT JOIN current_referrals USING (referral_id)
