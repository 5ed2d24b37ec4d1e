WITH queues AS (
    SELECT org_id FROM organization_routes WHERE by_queue
), desks AS (
    SELECT org_id FROM organizations WHERE routing_org AND deleted_at IS NULL EXCEPT FROM queues
), steps AS (
    SELECT DISTINCT referral_id, org_id, stage_type, stage_date, updated_at,
                    if(stage_type = 7, created_at, stage_ts) AS happened_at
    FROM curated_timeline_stages
), entries AS (
    SELECT referral_id, org_id, stage_date AS event_date, coalesce(happened_at, updated_at) AS action_at,
           CASE WHEN stage_type = 7 AND org_id IN (FROM queues) THEN 13 ELSE stage_type END AS event_code
    FROM steps
    UNION ALL
    SELECT referral_id, org_id, changed_at::DATE, changed_at, 13
    FROM holder_changes
    WHERE previous_org IN (FROM desks) AND org_id NOT IN (FROM desks)
), typed AS (
    SELECT e.*, o.name AS org_name,
           CASE WHEN e.org_id IN (SELECT org_id FROM organization_routes WHERE by_prefix) THEN 2
                WHEN o.routing_org THEN 1 ELSE 0 END AS org_type_code
    FROM entries e LEFT JOIN curated_organizations o USING (org_id)
)
SELECT referral_id, org_id, org_name, org_type_code,
       ['Provider', 'Routing Organization', 'Emergent Organization'][org_type_code + 1] AS org_type,
       event_date, action_at, event_code,
       if(event_code = 13, 'Queued: Referral placed in provider queue on:', c.name || ' - ' || c.label) AS event_text,
       list_position([7, 13, 8, 12, 9, 10, 11], event_code) AS event_order
FROM typed LEFT JOIN code_lists c ON c.list_name = 'stage' AND c.code = event_code
