WITH parties AS (
    SELECT version_id, list_sort(list(DISTINCT to_json([first_name, last_name, relationship])::VARCHAR)) AS party
    FROM attendee_elements GROUP BY ALL
)
SELECT report_id, referral_id,
       coalesce(min(if(state = 'approved', report_id, NULL)) OVER visit, min(report_id) OVER visit) AS kept_report_id,
       count(*) OVER visit AS group_size
FROM current_reports LEFT JOIN parties USING (version_id)
WHERE referral_id IS NOT NULL AND visit_date IS NOT NULL AND start_time IS NOT NULL
WINDOW visit AS (PARTITION BY referral_id, visit_date, start_time, report_type, party)
QUALIFY report_id <> kept_report_id
