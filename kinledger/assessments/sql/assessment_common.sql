WITH pairs AS (
    SELECT DISTINCT case_id, provider_id
    FROM case_documents SEMI JOIN kept_cases USING (case_id)
    WHERE collection_name = 'referrals' AND provider_id <> 1
), phases AS (
    SELECT case_id,
           epoch_ms(nullif(first(assignment1 ORDER BY assignment1 DESC NULLS FIRST), -1)) AS plan_at,
           epoch_ms(nullif(first(assignment2 ORDER BY assignment2 DESC NULLS FIRST), -1)) AS transition_at,
           epoch_ms(nullif(first(assignment3 ORDER BY assignment3 DESC NULLS FIRST), -1)) AS end_at
    FROM case_documents WHERE collection_name = 'timestamps' GROUP BY ALL
), raw AS (
    SELECT * REPLACE (lower(nullif(office, '')) AS office, array_to_string(community, '; ') AS community,
                      array_to_string(additional, '; ') AS additional),
           lower(nullif(family, '')) AS case_name
    FROM (SELECT case_id, form_id, face_sheet.*, end_of_intervention.* FROM assessment_forms)
), cleaned AS (
    SELECT case_id, form_id, num_caregivers, num_children,
           TRY_CAST(regexp_extract(COLUMNS('^date_'), '^\d{4}-\d\d-\d\d') AS DATE),
           trim(regexp_replace(COLUMNS(['referral_number', 'case_name', 'office', 'agency', 'therapist', 'service_type',
                                        'referral_reason', 'end_reason', 'not_completed', 'community', 'additional']),
                               '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))
    FROM raw
)
SELECT case_id, provider_id, form_id, referral_number, case_name, office, agency, therapist, service_type,
       date_referral, date_first_meeting, plan_at, transition_at, end_at, num_caregivers, num_children,
       referral_reason, end_reason, not_completed, coalesce(community, '') AS community,
       coalesce(additional, '') AS additional, date_plan, date_transition, date_end
FROM pairs LEFT JOIN phases USING (case_id) LEFT JOIN cleaned USING (case_id)
