SELECT stage_id, referral_id, org_id, created_at AS queued_at, user_id AS coordinator_id,
       concat(last_name, ', ', first_name) AS coordinator_name
FROM timeline_stages s
JOIN staff_users USING (user_id)
WHERE stage_type = 7
  AND created_at = (SELECT max(created_at) FROM timeline_stages o
                    WHERE o.stage_type = 7 AND o.referral_id = s.referral_id AND o.org_id = s.org_id)
