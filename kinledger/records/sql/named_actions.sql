SELECT a.taken.action_id, a.incident_id, a.taken.action_type, c.name AS action_name, a.taken.other_action
FROM (SELECT incident_id, unnest(actions) AS taken FROM incident_reports) a
LEFT JOIN code_lists c ON c.list_name = 'action_type' AND c.code = a.taken.action_type
WHERE a.taken IS NOT NULL AND a.taken.deleted_at IS NULL
