WITH levels AS (
    SELECT episode_key, referral_id, supervision_level AS referral_level,
           min(referral_id) OVER same AS first_referral_id,
           min(e.start_date) OVER same AS level_start,
           max(resolved_date) OVER same AS level_end
    FROM child_referral_episode e JOIN current_referrals USING (referral_id)
    WINDOW same AS (PARTITION BY episode_key, supervision_level)
), departures AS (
    SELECT DISTINCT ON (referral_id, visit_type) referral_id, report_id, visit_date, visit_type
    FROM current_reports JOIN current_referrals USING (referral_id)
    WHERE visit_type <> supervision_level
      AND list_sort([visit_type, supervision_level]) <> ['Transport Only', 'Unsupervised']
    ORDER BY report_id
)
SELECT episode_key || '_' || coalesce(report_id, referral_id) AS level_key, episode_key, referral_id, referral_level,
       level_start, level_end, report_id, visit_date AS report_date, visit_type AS report_level
FROM levels LEFT JOIN departures USING (referral_id)
WHERE report_id IS NOT NULL OR referral_id = first_referral_id
