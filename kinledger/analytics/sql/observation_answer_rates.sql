SELECT question, year(visit_date)::INTEGER AS visit_year, count(*) FILTER (answer = 1) AS yes_count,
       count(*) FILTER (answer = 0) AS no_count, count(*) FILTER (answer = 2) AS na_count,
       count(*) FILTER (answer IS NULL) AS unanswered_count, yes_count / nullif(yes_count + no_count, 0) AS yes_rate
FROM current_reports JOIN question_answers USING (report_id)
WHERE visit_date IS NOT NULL
GROUP BY 1, 2
