WITH versions AS (
    SELECT 'referral' AS entity, referral_id AS entity_id, version_id, is_current, version_created_at, deleted_at
    FROM service_referrals
    UNION ALL
    SELECT 'report', report_id, version_id, is_current, version_created_at, deleted_at FROM visit_reports
), compared AS (
    SELECT *, coalesce(is_current, false) AS marked, deleted_at IS NOT NULL AS is_deleted,
           EXISTS (FROM versions o WHERE o.entity = v.entity AND o.entity_id = v.entity_id
                     AND o.version_id < v.version_id AND o.version_created_at > v.version_created_at) AS is_early
    FROM versions v WHERE entity_id IS NOT NULL
)
SELECT entity, entity_id, count(*) AS version_count, count(*) FILTER (marked) AS current_count,
       bool_or(marked) AND NOT arg_max(marked, version_id) AS stale_current,
       bool_or(is_early) AS clock_backwards,
       bool_or(is_deleted) AND NOT arg_max(is_deleted, version_id) AS deleted_in_history
FROM compared
GROUP BY entity, entity_id
HAVING current_count <> 1 OR stale_current OR clock_backwards OR deleted_in_history
