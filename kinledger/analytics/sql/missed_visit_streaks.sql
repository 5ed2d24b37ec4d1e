WITH placed AS (
    SELECT referral_id, report_id, visit_date, is_missed,
           row_number() OVER (PARTITION BY referral_id ORDER BY visit_date, report_id) AS place,
           row_number() OVER (PARTITION BY referral_id, is_missed ORDER BY visit_date, report_id) AS place_in_kind,
           count(*) OVER (PARTITION BY referral_id) AS places
    FROM live_reports
    WHERE (is_attended OR is_missed) AND visit_date IS NOT NULL
)
SELECT referral_id, arg_min(report_id, place) AS first_report_id, min(visit_date) AS first_date,
       max(visit_date) AS last_date, count(*) AS missed_count, max(place) = max(places) AS is_open
FROM placed
WHERE is_missed
GROUP BY referral_id, place - place_in_kind
HAVING count(*) >= 3
