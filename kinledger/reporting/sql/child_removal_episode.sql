WITH picked AS (
    SELECT person_id, removal_date, count(*) AS referral_count,
           first(e ORDER BY referral_id) AS opening,
           first(e ORDER BY referral_id DESC) AS closing,
           first(e ORDER BY first_visit_id) FILTER (first_visit_id IS NOT NULL) AS visited,
           first(e ORDER BY first_report_id) FILTER (first_report_id IS NOT NULL) AS reported,
           first(e ORDER BY referral_id) FILTER (is_emergent = 1) AS urgent
    FROM child_referral_episode e
    GROUP BY person_id, removal_date
)
SELECT opening.episode_key, person_id, removal_date, opening.own_date, opening.imputed_date, opening.is_imputed,
       opening.start_date, opening.is_emergent, closing.resolved_date, closing.visitation_ended,
       visited.referral_id AS first_referral_id, visited.first_visit_id, visited.first_visit_date,
       if(reported.first_report_date < opening.first_visit_date, reported.first_report_date, NULL)
           AS first_attempt_date,
       visited.modality_code, if(visited.modality_code = 1, 'Virtual', 'In Person') AS modality,
       referral_count, urgent.outcome, code AS outcome_code
FROM picked LEFT JOIN text_codes ON list_name = 'outcome' AND name = urgent.outcome
