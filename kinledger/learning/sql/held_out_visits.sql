SELECT report_id, is_missed::INTEGER AS missed
FROM live_reports
WHERE (is_attended OR is_missed) AND visit_date >= DATE '2024-01-01'
