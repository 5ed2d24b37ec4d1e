WITH texts AS (
    SELECT 'service_referrals' AS table_name, version_id, column_name, body
    FROM service_referrals UNPIVOT (body FOR column_name IN (child_details, parent_details, safety_issues))
    UNION ALL
    SELECT 'visit_reports', version_id, column_name, body
    FROM visit_reports UNPIVOT (body FOR column_name IN (attendees, transport_details, observations))
), findings AS (
    SELECT table_name, version_id, column_name,
           CASE WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body) <> if(column_name = 'observations', 'OBJECT', 'ARRAY') THEN 'wrong_shape'
           END AS problem
    FROM texts
    UNION ALL SELECT 'service_referrals', version_id, 'child_details', 'bad_date'
              FROM child_elements WHERE removal_text <> '' AND own_date IS NULL
    UNION ALL SELECT 'visit_reports', version_id, 'transport_details', 'bad_clock'
              FROM leg_elements WHERE start_clock NOT IN ('', '0') AND start_minute IS NULL
    UNION ALL SELECT 'visit_reports', version_id, 'transport_details', 'bad_clock'
              FROM leg_elements WHERE end_clock NOT IN ('', '0') AND end_minute IS NULL
    UNION ALL SELECT 'visit_reports', version_id, 'transport_details', 'bad_distance'
              FROM leg_elements WHERE distance <> '' AND miles IS NULL
)
SELECT *, count(*) AS occurrences FROM findings WHERE problem IS NOT NULL GROUP BY ALL
