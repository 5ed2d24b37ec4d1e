SELECT *,
       coalesce(lead(held_from) OVER (PARTITION BY referral_id ORDER BY held_from, provider_id)
                    - INTERVAL 1 MILLISECOND,
                TIMESTAMP '2025-01-01') AS held_until
FROM (SELECT referral_id, org_id AS provider_id, min(version_created_at) AS held_from
      FROM curated_service_referrals
      WHERE is_ingested AND deleted_at IS NULL AND version_created_at IS NOT NULL
      GROUP BY ALL)
