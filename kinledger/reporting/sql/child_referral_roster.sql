WITH history AS (
    SELECT referral_id, deleted_at, updated_at, person_id, own_date
    FROM curated_service_referrals JOIN child_elements USING (version_id)
    WHERE is_ingested
), listed AS (
    SELECT DISTINCT ON (referral_id, person_id) *
    FROM live_referrals JOIN child_elements USING (version_id)
    WHERE person_id IS NOT NULL
    ORDER BY place
)
SELECT referral_id, person_id, first_name, last_name, start_date, own_date,
       coalesce(own_date, (SELECT h.own_date FROM history h
                           WHERE h.referral_id = c.referral_id AND h.person_id = c.person_id
                             AND h.own_date IS NOT NULL AND h.updated_at IS NOT NULL
                           ORDER BY h.updated_at DESC, h.own_date LIMIT 1)) AS known_date,
       CASE WHEN routing_org_id IN (SELECT org_id FROM organization_routes WHERE by_phrase)
             AND outcome <> 'Not a 72 Hour Referral' THEN 1 ELSE 0 END AS is_emergent,
       outcome
FROM listed c
WHERE NOT EXISTS (FROM history h WHERE h.referral_id = c.referral_id AND h.deleted_at IS NOT NULL)
