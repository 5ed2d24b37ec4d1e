WITH listed AS (
    SELECT DISTINCT ON (referral_id, person_id) *
    FROM live_people WHERE relationship = 'Child' AND person_id IS NOT NULL ORDER BY place
), seen AS (
    SELECT c.referral_id, c.person_id, report_id, visit_date, report_type, is_attended, is_virtual
    FROM listed c
    JOIN current_reports v ON v.referral_id = c.referral_id AND v.state = 'approved'
    JOIN attendee_elements a
      ON a.version_id = v.version_id AND a.first_name = c.first_name AND a.last_name = c.last_name
)
SELECT referral_id, person_id, r.report_id AS first_report_id, r.visit_date AS first_report_date,
       if(r.is_attended, 'Attended', r.report_type) AS first_report_status,
       v.report_id AS first_visit_id, v.visit_date AS first_visit_date,
       CASE WHEN v.is_virtual THEN 1 WHEN v.is_attended THEN 0 END AS modality_code,
       CASE WHEN v.is_virtual THEN 'Virtual' WHEN v.is_attended THEN 'In Person' END AS modality
FROM (SELECT DISTINCT ON (referral_id, person_id) * FROM seen ORDER BY report_id) r
LEFT JOIN (SELECT DISTINCT ON (referral_id, person_id) * FROM seen WHERE is_attended ORDER BY report_id) v
    USING (referral_id, person_id)
