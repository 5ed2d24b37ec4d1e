SELECT snapshot, lookup_name, lookup_value, count(*) AS row_count,
       count(*) FILTER (deleted_at IS NULL AND is_current) AS current_rows, min(id) AS first_id, max(id) AS last_id
FROM (SELECT 'curated_visit_reports' AS snapshot, unnest(['visit_month', 'referral_id']) AS lookup_name,
             unnest([strftime(visit_date, '%Y-%m'), referral_id::VARCHAR]) AS lookup_value,
             version_id AS id, deleted_at, is_current
      FROM curated_visit_reports
      UNION ALL
      SELECT 'curated_service_referrals', unnest(['referral_id', 'org_id']), unnest([referral_id, org_id])::VARCHAR,
             version_id, deleted_at, is_current
      FROM curated_service_referrals
      UNION ALL
      SELECT 'curated_timeline_stages', 'referral_id', referral_id::VARCHAR, stage_id, deleted_at, true
      FROM curated_timeline_stages)
GROUP BY ALL
