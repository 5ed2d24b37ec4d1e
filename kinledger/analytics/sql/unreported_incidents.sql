SELECT *
FROM (SELECT report_id, referral_id, org_id, visit_date,
             (SELECT min(incident_date) FROM incident_reports i
              WHERE i.referral_id = v.referral_id AND i.deleted_at IS NULL AND incident_date >= visit_date
             ) AS next_incident_date
      FROM current_reports v JOIN live_referrals USING (referral_id) JOIN question_answers USING (report_id)
      WHERE question = 'unusualIncidents' AND answer = 1 AND visit_date IS NOT NULL)
WHERE next_incident_date IS NULL OR next_incident_date > visit_date + 2
