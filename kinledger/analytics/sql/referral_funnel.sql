WITH steps AS (
    SELECT referral_id, list(stage_type) AS seen, min(stage_ts) FILTER (stage_type = 8) AS accepted_at
    FROM timeline_stages WHERE deleted_at IS NULL GROUP BY ALL
), visits AS (
    SELECT DISTINCT referral_id, true AS has_visit FROM current_reports WHERE state = 'approved' AND is_attended
)
SELECT date_trunc('quarter', created_at)::DATE AS quarter_start, coalesce(region_code, -1) AS region_code,
       count(*) AS referrals,
       count(*) FILTER (list_has_all(seen, [12])) AS rejected,
       count(*) FILTER (list_has_all(seen, [8])) AS accepted,
       count(*) FILTER (list_has_all(seen, [8, 10])) AS scheduled,
       count(*) FILTER (list_has_all(seen, [8, 10]) AND has_visit) AS visited,
       median(date_diff('microsecond', created_at, accepted_at) / 3.6e9) AS median_accept_hours
FROM live_referrals LEFT JOIN steps USING (referral_id) LEFT JOIN visits USING (referral_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
