WITH weeks AS (
    SELECT referral_id, visit_frequency,
           least(resolved_date, DATE '2024-12-31') AS last_day,
           unnest(generate_series(start_date, last_day - 6, INTERVAL 7 DAY))::DATE AS week
    FROM live_referrals JOIN referral_resolution_dates USING (referral_id)
    WHERE visit_frequency >= 1
), counted AS (
    SELECT *, (SELECT count(*) FROM current_reports v
               WHERE v.referral_id = w.referral_id AND is_attended AND visit_date BETWEEN week AND week + 6) AS visits
    FROM weeks w
)
SELECT referral_id, count(*) AS week_count, count(*) FILTER (visits >= visit_frequency) AS weeks_met,
       count(*) FILTER (visits = 0) AS empty_weeks, sum(greatest(visit_frequency - visits, 0))::BIGINT AS visits_owed
FROM counted
GROUP BY ALL
