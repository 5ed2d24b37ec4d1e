SELECT 'replica' AS layer, table_name AS dataset, row_count FROM source_replication
UNION ALL SELECT 'curated', snapshot, row_count FROM curated_rebuild
UNION ALL SELECT unnest(['reporting', 'export']), dataset, row_count FROM reporting_refresh
UNION ALL SELECT 'export', 'visit_billing', count(*) FROM visit_billing
UNION ALL SELECT 'export', 'intake_billing', count(*) FROM intake_billing
UNION ALL SELECT 'export', 'incident_billing', count(*) FROM incident_billing
