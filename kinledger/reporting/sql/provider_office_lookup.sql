SELECT DISTINCT org_id, office,
       TRY_CAST(regexp_extract(regexp_extract(office, '(?s)\((\d.*)\)', 1), '^\d{1,18}$') AS BIGINT) AS office_code
FROM curated_service_referrals
WHERE is_current AND is_ingested
