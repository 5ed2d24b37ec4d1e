SELECT event_at::DATE AS event_date, org_id, stage_type, count(*) AS event_count, min(event_at) AS first_at,
       max(event_at) AS last_at
FROM (SELECT DISTINCT referral_id, org_id, stage_type,
                      coalesce(if(stage_type = 7, created_at, stage_ts), updated_at) AS event_at
      FROM timeline_stages WHERE deleted_at IS NULL)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
