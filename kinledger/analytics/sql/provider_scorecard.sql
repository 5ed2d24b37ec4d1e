SELECT *, missed / nullif(attended + missed, 0) AS missed_rate,
       rank() OVER (PARTITION BY visit_month ORDER BY attended DESC)::INTEGER AS volume_rank
FROM (SELECT provider_id, date_trunc('month', visit_date)::DATE AS visit_month, count(*) AS reports,
             count(DISTINCT referral_id) AS referrals, count(*) FILTER (is_attended) AS attended,
             count(*) FILTER (is_missed) AS missed, count(*) FILTER (is_attended AND is_virtual) AS virtual_visits,
             count(*) FILTER (created_at::DATE > visit_date + 5) AS late_reports
      FROM live_reports JOIN visit_provider_attribution USING (report_id, referral_id)
      WHERE provider_id IS NOT NULL AND visit_date IS NOT NULL
      GROUP BY ALL)
