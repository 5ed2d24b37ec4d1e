SELECT report_id, count(*) AS leg_count, sum(miles ORDER BY place) AS travel_miles,
       sum(end_minute - start_minute)::BIGINT AS travel_minutes
FROM scoped_reports JOIN leg_elements USING (version_id)
GROUP BY ALL
