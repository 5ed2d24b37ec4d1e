SELECT *,
       CASE WHEN accepted_at > coalesce(rejected_at, '-infinity') THEN 1
            WHEN rejected_at > coalesce(accepted_at, '-infinity') THEN 2 END AS decision_code,
       ['Accepted', 'Rejected'][decision_code] AS decision,
       [accepted_at, rejected_at][decision_code] AS decision_at
FROM (SELECT referral_id, org_id,
             max(if(stage_type = 8, stage_ts, NULL)) AS accepted_at,
             max(if(stage_type = 12, stage_ts, NULL)) AS rejected_at,
             min(if(stage_type = 9, stage_date, NULL)) AS first_confirmed_date,
             max(if(stage_type = 9, stage_date, NULL)) AS last_confirmed_date,
             min(if(stage_type = 10, stage_date, NULL)) AS first_scheduled_date,
             min(if(stage_type = 11, stage_date, NULL)) AS provider_resolved_date,
             nullif(count(*) FILTER (stage_type = 10), 0) AS schedule_attempts
      FROM timeline_stages
      WHERE referral_id IS NOT NULL AND org_id IS NOT NULL
      GROUP BY ALL)
