WITH legs AS (SELECT *, TRY_CAST(regexp_extract(driver, '^\d{1,18}$') AS BIGINT) AS driver_id FROM leg_elements)
SELECT concat(report_id, place) AS transport_key, report_id, place::INTEGER AS leg, v.referral_id, visit_plan_id,
       org_id, direction, visit_date, visit_date + to_minutes(start_minute) AS started_at,
       visit_date + to_minutes(end_minute) AS stopped_at, miles, driver_id,
       first_name || ' ' || last_name AS driver_name, child
FROM current_reports v
JOIN legs ON legs.version_id = v.version_id
JOIN live_referrals r ON r.referral_id = v.referral_id
LEFT JOIN staff_users ON user_id = driver_id
