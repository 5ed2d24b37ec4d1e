WITH visits AS (
    SELECT coalesce(region_code, -1) AS region_code, org_id, date_trunc('month', visit_date)::DATE AS visit_month,
           referral_id, (date_diff('second', starts, ends) + 86400) % 86400 AS seconds,
           (SELECT sum(miles) FROM leg_elements l WHERE l.version_id = v.version_id) AS distance
    FROM current_reports v JOIN live_referrals USING (referral_id)
    WHERE state = 'approved' AND is_attended AND visit_date IS NOT NULL
)
SELECT (3 - grouping(region_code) - grouping(org_id) - grouping(visit_month))::INTEGER AS depth,
       region_code, org_id, visit_month, count(*) AS visits, count(DISTINCT referral_id) AS referrals,
       coalesce(sum(seconds), 0) / 3600 AS visit_hours, coalesce(sum(distance), 0) AS miles
FROM visits
GROUP BY ROLLUP (region_code, org_id, visit_month)
HAVING count(*) > 0
