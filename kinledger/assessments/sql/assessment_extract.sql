SELECT 'assessment_common' AS table_name, count(*) AS row_count FROM assessment_common
UNION ALL
SELECT 'assessment_providers', count(*) FROM assessment_providers
UNION ALL
SELECT domain, count(form_id)
FROM (VALUES ('child_functioning'), ('caregiver_functioning'), ('family_functioning'), ('caregiver_advocacy')) d(domain)
LEFT JOIN (FROM rating_elements SEMI JOIN kept_cases USING (case_id)) USING (domain)
GROUP BY ALL
