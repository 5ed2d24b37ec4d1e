WITH sittings AS (
    SELECT case_id, form_id, unnest(assessments) AS a,
           generate_subscripts(assessments, 1)::INTEGER AS assessment_sequence
    FROM assessment_forms
), people AS (
    SELECT *, 'child_functioning' AS domain, unnest(a.child_functioning) AS p FROM sittings
    UNION ALL SELECT *, 'caregiver_functioning', unnest(a.caregiver_functioning) FROM sittings
    UNION ALL SELECT *, 'family_functioning', {person_id: NULL, ratings: a.family_functioning} FROM sittings
    UNION ALL SELECT *, 'caregiver_advocacy', {person_id: NULL, ratings: a.caregiver_advocacy} FROM sittings
)
SELECT case_id, form_id, domain, assessment_sequence, person_id, item.item_id, nullif(item.rating, -1) AS rating,
       regexp_replace(item.comment, '[\t-\r\x{85}\p{Z}]+', ' ', 'g') AS comment
FROM (SELECT * EXCLUDE (a, p), p.person_id, unnest(p.ratings) AS item FROM people)
WHERE item IS NOT NULL
