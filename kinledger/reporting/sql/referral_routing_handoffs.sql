WITH desks AS (SELECT org_id FROM organizations WHERE routing_org AND deleted_at IS NULL)
SELECT referral_id, org_id, min(changed_at) AS provider_received_at, count(*) AS handoff_count
FROM holder_changes
WHERE previous_org IN (FROM desks) AND org_id NOT IN (FROM desks)
GROUP BY ALL
