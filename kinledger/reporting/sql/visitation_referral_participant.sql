WITH people AS (
    SELECT DISTINCT p.referral_id, p.version_id, p.person_id, p.first_name, p.last_name, c.removal_text, c.own_date,
                    if(c.removal_text IS NULL, p.relationship, 'Child') AS role
    FROM live_people p
    LEFT JOIN child_elements c ON c.version_id = p.version_id AND c.person_id = p.person_id
    WHERE p.person_id IS NOT NULL
), concerns AS (
    SELECT version_id, issue->>'exhibitorId' AS person_id, issue->>'exhibitorRole' AS role,
           first(issue ORDER BY place) AS concern
    FROM safety_elements GROUP BY ALL
)
SELECT concat_ws('_', person_id, p.referral_id, if(role = 'Child', 1, 2)) AS participant_key, p.referral_id, person_id,
       concat(first_name, ' ', last_name) AS participant_name, if(role = 'Child', 1, 2) AS role_code, role,
       own_date AS removal_date,
       if((concern->>'angerOutbursts') = 'true', 1, 0) AS anger_outbursts,
       if((concern->>'inappropriateTouching') = 'true', 1, 0) AS inappropriate_touching,
       if((concern->>'inappropriateConversation') = 'true', 1, 0) AS inappropriate_conversation,
       if((concern->>'substanceAbuse') = 'true', 1, 0) AS substance_abuse,
       if((concern->>'leaveWithChild') = 'true', 1, 0) AS leave_with_child,
       if((concern->>'threateningBehavior') = 'true', 1, 0) AS threatening_behavior,
       if((concern->>'medicallyComplex') = 'true', 1, 0) AS medically_complex,
       if((concern->>'restrainingOrder') = 'true', 1, 0) AS restraining_order,
       if((concern->>'domesticViolence') = 'true', 1, 0) AS domestic_violence,
       if((concern->>'other') = 'true', 1, 0) AS other,
       if(concern IS NULL, NULL, safety_explanation) AS safety_explanation
FROM people p
JOIN live_referrals USING (version_id)
LEFT JOIN concerns USING (version_id, person_id, role)
