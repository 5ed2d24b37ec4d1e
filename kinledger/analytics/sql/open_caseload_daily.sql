SELECT org_id, calendar_date, count(*) AS open_referrals, count(*) FILTER (calendar_date = first_day) AS opened,
       count(*) FILTER (calendar_date = resolved_date) AS closed
FROM (SELECT org_id, coalesce(start_date, created_at::DATE) AS first_day, resolved_date,
             unnest(generate_series(first_day, resolved_date, INTERVAL 1 DAY))::DATE AS calendar_date
      FROM live_referrals JOIN referral_resolution_dates USING (referral_id))
GROUP BY ALL
