SELECT table_name, record_id, referral_id, service_date, payee_id, finance_number, rate_id, hours, miles, amount_cents,
       hold_reason
FROM (SELECT 'visit_billing' AS table_name, * FROM visit_billing
      UNION ALL BY NAME SELECT 'intake_billing' AS table_name, * FROM intake_billing
      UNION ALL BY NAME SELECT 'incident_billing' AS table_name, * FROM incident_billing)
