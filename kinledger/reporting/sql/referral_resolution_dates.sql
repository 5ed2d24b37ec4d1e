WITH typed AS (
    SELECT s.*, c.name, c.default_order
    FROM timeline_stages s JOIN code_lists c ON c.list_name = 'stage' AND c.code = s.stage_type
    WHERE s.deleted_at IS NULL
), restarts AS (
    SELECT referral_id, max(stage_id) AS restart_id FROM typed WHERE NOT is_edit AND default_order = 1 GROUP BY ALL
), resolutions AS (
    SELECT DISTINCT ON (referral_id) referral_id, stage_id, stage_date
    FROM typed WHERE name = 'Resolved' ORDER BY stage_id DESC
), acceptances AS (
    SELECT referral_id, min(created_at)::DATE AS accepted_on FROM timeline_stages WHERE stage_type = 8 GROUP BY ALL
)
SELECT referral_id,
       CASE WHEN stage_id >= coalesce(restart_id, stage_id) AND coalesce(referral_state, '') <> 'Reopened'
            THEN stage_date END AS manual_date,
       end_date,
       coalesce(start_date, created_at::DATE) + 180 AS limit_date,
       least(manual_date, end_date, limit_date) AS resolved_date,
       if(resolved_date <= DATE '2025-01-01', 1, 0) AS visitation_ended,
       accepted_on AS first_accepted_date
FROM current_referrals
LEFT JOIN restarts USING (referral_id)
LEFT JOIN resolutions USING (referral_id)
LEFT JOIN acceptances USING (referral_id)
WHERE form_version = 'Ingested'
