WITH bookings AS (
    SELECT DISTINCT user_id, report_id, visit_date, starts, ends
    FROM current_reports JOIN user_assignments ON report_version_id = version_id
    WHERE is_attended AND starts < ends
)
SELECT user_id, a.report_id, visit_date, count(*) AS overlap_count
FROM bookings a JOIN bookings b USING (user_id, visit_date)
WHERE a.report_id <> b.report_id AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
