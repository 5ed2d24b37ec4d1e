SELECT *, TIMESTAMP '2025-01-01' AS refreshed_at
FROM code_lists
WHERE list_name IN ('stage', 'party_type', 'action_type')
