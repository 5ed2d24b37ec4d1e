SELECT form_id,
       avg(rating) FILTER (domain = 'child_functioning') AS child_need,
       avg(rating) FILTER (domain = 'caregiver_functioning') AS caregiver_need,
       avg(rating) FILTER (domain = 'family_functioning') AS family_need,
       avg(rating) FILTER (domain = 'caregiver_advocacy') AS advocacy_need
FROM rating_elements SEMI JOIN kept_cases USING (case_id)
WHERE assessment_sequence = 1 AND rating BETWEEN 0 AND 3
GROUP BY form_id
HAVING count(DISTINCT domain) = 4
