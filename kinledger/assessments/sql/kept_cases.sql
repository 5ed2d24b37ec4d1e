SELECT DISTINCT case_id
FROM case_documents
WHERE collection_name = 'cases' AND case_id IS NOT NULL AND case_profile.case_status <> 'deleted'
