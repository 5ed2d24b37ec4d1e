SELECT coalesce(region_code::VARCHAR, 'all') AS region_label, coalesce(year(created_at)::VARCHAR, 'all') AS year_label,
       count(*) AS listings, count(DISTINCT person_id) AS children
FROM live_referrals JOIN child_elements USING (version_id)
WHERE person_id IS NOT NULL AND region_code IS NOT NULL AND created_at IS NOT NULL
GROUP BY CUBE (region_code, year(created_at))
