WITH latest AS (
    SELECT referral_id, org_id AS provider_id,
           max(action_at) FILTER (event_code = 13) AS received,
           max(action_at) FILTER (event_code = 8) AS accepted,
           max(event_date) FILTER (event_code = 10) AS scheduled
    FROM visitation_referral_action_log GROUP BY ALL
)
SELECT report_id, provider_id,
       if(received <= visit_date, received, NULL) AS received_at,
       if(accepted <= visit_date, accepted, NULL) AS accepted_at,
       if(scheduled <= visit_date, scheduled, NULL) AS scheduled_date
FROM visit_provider_attribution
JOIN live_reports USING (report_id, referral_id)
LEFT JOIN latest USING (referral_id, provider_id)
