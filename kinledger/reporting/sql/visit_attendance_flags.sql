WITH absences AS (
    SELECT report_id, p.relationship
    FROM live_reports v JOIN live_people p USING (referral_id)
    WHERE p.first_name IS NOT NULL AND p.last_name IS NOT NULL
      AND NOT EXISTS (FROM attendee_elements a
                      WHERE a.version_id = v.version_id AND a.relationship = p.relationship
                        AND a.first_name = p.first_name AND a.last_name = p.last_name)
)
SELECT report_id,
       CASE WHEN is_missed OR report_id IN (SELECT report_id FROM absences WHERE relationship = 'Parent')
            THEN 1 ELSE 0 END AS parent_missed,
       CASE WHEN is_missed OR report_id IN (SELECT report_id FROM absences) THEN 1 ELSE 0 END AS any_missed
FROM live_reports
