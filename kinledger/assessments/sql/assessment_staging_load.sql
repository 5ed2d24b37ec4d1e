WITH common AS (
    SELECT case_id
    FROM case_documents LEFT JOIN assessment_forms USING (case_id)
    WHERE collection_name = 'referrals' AND provider_id <> 1
)
SELECT 'common' AS table_name, count(*) AS row_count, count(DISTINCT case_id) AS case_count FROM common
UNION ALL
SELECT domain, count(form_id), count(DISTINCT case_id)
FROM (VALUES ('child_functioning'), ('caregiver_functioning'), ('family_functioning'), ('caregiver_advocacy')) d(domain)
LEFT JOIN (FROM rating_elements JOIN common USING (case_id)) USING (domain)
GROUP BY ALL
