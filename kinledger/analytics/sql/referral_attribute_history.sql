WITH marked AS (
    SELECT *, deleted_at IS NOT NULL AS is_deleted,
           json_array(org_id, supervision_level, referral_state, deleted_at IS NOT NULL)::VARCHAR AS tracked
    FROM service_referrals WHERE referral_id IS NOT NULL
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY referral_id ORDER BY version_id)::INTEGER AS period_number
    FROM (SELECT *, if(tracked = lag(tracked) OVER (PARTITION BY referral_id ORDER BY version_id), 0, 1) AS is_new
          FROM marked)
)
SELECT *, lead(valid_from) OVER history AS valid_to, lead(period_number) OVER history IS NULL AS is_latest
FROM (SELECT referral_id, period_number, org_id, supervision_level, referral_state, is_deleted,
             min(version_id) AS first_version_id, count(*) AS version_count,
             first(version_created_at ORDER BY version_id) AS valid_from
      FROM numbered GROUP BY ALL)
WINDOW history AS (PARTITION BY referral_id ORDER BY period_number)
