SELECT * EXCLUDE (county_codes, route_labels, locations)
FROM organizations
WHERE org_id IN (SELECT org_id FROM org_contracts WHERE contract_owner = 21)
