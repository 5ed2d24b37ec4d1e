SELECT org_id, name AS provider_name,
       TRY_CAST(regexp_replace(split_part(registry_number, '/', 1), '[^0-9]', '', 'g') AS BIGINT) AS provider_number,
       TRY_CAST(regexp_replace(split_part(registry_number, '/', 2), '[^0-9]', '', 'g') AS BIGINT) AS finance_number
FROM organizations
