WITH visits AS (
    SELECT referral_id, coalesce(r.region_code, -1) AS region_code, report_id, visit_date, visit_type
    FROM current_reports v JOIN live_referrals r USING (referral_id)
    WHERE state = 'approved' AND is_attended AND visit_date IS NOT NULL
      AND visit_type IN ('Supervised', 'Monitored', 'Unsupervised')
),
spells AS (
    SELECT region_code, min(visit_date) FILTER (visit_type <> 'Supervised') AS eased_on,
           (coalesce(eased_on, max(visit_date)) - min(visit_date))::INT AS duration_days
    FROM visits GROUP BY region_code, referral_id
    HAVING first(visit_type ORDER BY visit_date, report_id) = 'Supervised'
),
steps AS (
    SELECT region_code, duration_days,
           (SELECT count(*) FROM spells later
            WHERE later.region_code = s.region_code AND later.duration_days >= s.duration_days) AS at_risk,
           count(eased_on) AS eased, count(*) - count(eased_on) AS censored
    FROM spells s GROUP BY region_code, duration_days
)
SELECT *, product(1 - eased / at_risk) OVER (PARTITION BY region_code ORDER BY duration_days) AS still_supervised
FROM steps
