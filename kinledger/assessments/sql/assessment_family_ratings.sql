SELECT * EXCLUDE (person_id)
FROM rating_elements SEMI JOIN kept_cases USING (case_id)
WHERE domain IN ('family_functioning', 'caregiver_advocacy')
