SELECT DISTINCT org_id, region_code, 'Region ' || region_code AS region_name
FROM curated_service_referrals
WHERE is_current AND is_ingested AND region_code <> 7
