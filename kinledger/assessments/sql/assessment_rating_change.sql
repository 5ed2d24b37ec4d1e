WITH highest AS (
    SELECT form_id, domain, person_id, item_id, assessment_sequence, max(rating) AS rating
    FROM rating_elements SEMI JOIN kept_cases USING (case_id)
    WHERE rating BETWEEN 0 AND 3 AND item_id IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT form_id, domain, person_id, item_id, arg_min(rating, assessment_sequence) AS opening,
           arg_max(rating, assessment_sequence) AS closing
    FROM highest GROUP BY ALL HAVING count(*) > 1
)
SELECT coalesce(face_sheet.service_type, 'unknown') AS service_type, domain, item_id, count(*) AS series_count,
       count(*) FILTER (closing < opening) AS improved, count(*) FILTER (closing = opening) AS unchanged,
       count(*) FILTER (closing > opening) AS worsened,
       avg(opening) AS mean_first, avg(closing - opening) AS mean_change
FROM series JOIN assessment_forms USING (form_id)
GROUP BY ALL
