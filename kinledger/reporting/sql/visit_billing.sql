WITH travel AS (
    SELECT version_id, sum((end_minute - start_minute + 1440) % 1440) / 60 AS hours, sum(miles) AS known_miles,
           count(miles) = count(*) AS is_whole, sum(TRY_CAST(miles AS DECIMAL(20, 9))) AS exact_miles
    FROM leg_elements GROUP BY ALL
),
charges AS (
    SELECT v.report_id, r.referral_id, visit_date, a.provider_id, finance_number, rate_id,
           if(is_attended, (date_diff('second', starts, ends) + 86400) % 86400, NULL) AS seconds,
           CASE WHEN is_missed THEN NULL WHEN is_whole THEN exact_miles WHEN is_whole IS NULL THEN 0 END AS distance,
           -- In billionths of a cent per 3600, so that all of it is whole numbers.
           seconds::HUGEINT * visit_hour_cents * 1000000000
               + if(distance = 0, 0, (distance * 1000000000)::HUGEINT * mile_cents * 3600) AS units,
           if(is_missed, no_show_cents, sign(units) * ((abs(units) + 1800000000000) // 3600000000000)) AS cents,
           kept_report_id, provider_name, provider_number, visit_plan_id, region_code, r.service_type, visit_type,
           v.is_virtual, is_missed, coalesce(travel.hours, 0) AS travel_hours,
           CASE WHEN v.version_id IN (SELECT version_id FROM json_quarantine WHERE column_name = 'transport_details')
                    THEN 'unreadable_travel'
                WHEN travel_hours > 12 OR known_miles > 500 THEN 'implausible_travel'
                WHEN (SELECT routing_org FROM organizations o WHERE o.org_id = a.provider_id) THEN 'routing_payee'
           END AS review_reason
    FROM current_reports v
    JOIN live_referrals r ON r.referral_id = v.referral_id
    JOIN visit_provider_attribution a ON a.report_id = v.report_id
    LEFT JOIN provider_identities payee ON payee.org_id = a.provider_id
    LEFT JOIN travel ON travel.version_id = v.version_id
    LEFT JOIN duplicate_visit_reports d ON d.report_id = v.report_id
    LEFT JOIN LATERAL (
        SELECT * FROM billing_rates b
        WHERE b.deleted_at IS NULL AND (b.org_id IS NULL OR b.org_id = a.provider_id)
          AND (b.service_type IS NULL OR b.service_type = r.service_type)
          AND v.visit_date >= b.valid_from AND coalesce(v.visit_date <= b.valid_to, true)
        ORDER BY b.org_id IS NULL, b.service_type IS NULL, b.valid_from DESC, b.rate_id DESC LIMIT 1
    ) rate ON true
    WHERE state = 'approved' AND (is_attended OR is_missed)
)
SELECT report_id AS record_id, referral_id, visit_date AS service_date, provider_id AS payee_id, finance_number,
       rate_id, seconds / 3600 AS hours, distance::DOUBLE AS miles, cents::BIGINT AS amount_cents,
       CASE WHEN kept_report_id IS NOT NULL THEN 'duplicate'
            WHEN finance_number IS NULL THEN 'no_payee'
            WHEN cents IS NULL THEN 'no_amount' END AS hold_reason,
       review_reason, date_trunc('month', visit_date)::DATE AS billing_month, provider_name, provider_number,
       visit_plan_id, region_code, service_type, visit_type, if(is_virtual, 1, 0) AS is_virtual,
       if(is_missed, 1, 0) AS no_show, travel_hours, kept_report_id AS duplicate_of
FROM charges
