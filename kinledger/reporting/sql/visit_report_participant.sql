WITH present AS (
    SELECT *, row_number() OVER (PARTITION BY version_id ORDER BY first_place) AS seat
    FROM (SELECT version_id, first_name, last_name, relationship, min(place) AS first_place
          FROM attendee_elements GROUP BY ALL)
), identified AS (
    SELECT DISTINCT report_id, v.referral_id, seat, a.relationship, p.person_id,
           p.last_name || ', ' || p.first_name AS participant_name,
           if(a.relationship = 'Child' AND r.service_type = 'Sibling', 'Sibling', a.relationship) AS role,
           if(cancellation_type = 'No-show' AND caused_by = a.relationship, 1, 0) AS no_show
    FROM current_reports v
    JOIN live_referrals r ON r.referral_id = v.referral_id
    JOIN present a ON a.version_id = v.version_id
    LEFT JOIN live_people p ON p.referral_id = v.referral_id AND p.relationship = a.relationship
                           AND p.first_name = a.first_name AND p.last_name = a.last_name
), coded AS (
    SELECT identified.*, if(role IS NULL, 15, coalesce(code, 0)) AS role_code
    FROM identified LEFT JOIN text_codes ON list_name = 'role' AND name = role
)
SELECT concat_ws('_', coalesce(person_id, 'R' || seat), report_id, role_code) AS attendee_key, report_id, referral_id,
       (SELECT min(participant_key) FROM visitation_referral_participant p
        WHERE p.referral_id = a.referral_id AND p.person_id = a.person_id AND p.role = a.relationship
       ) AS participant_key,
       person_id, participant_name, role, role_code, no_show
FROM coded a
