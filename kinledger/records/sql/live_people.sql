SELECT referral_id, p.*
FROM (SELECT version_id, place, person_id, first_name, last_name, 'Child' AS relationship FROM child_elements
      UNION ALL
      SELECT version_id, place, person_id, first_name, last_name, 'Parent' FROM parent_elements) p
JOIN live_referrals USING (version_id)
