SELECT *
FROM rating_elements SEMI JOIN kept_cases USING (case_id)
WHERE domain IN ('child_functioning', 'caregiver_functioning')
