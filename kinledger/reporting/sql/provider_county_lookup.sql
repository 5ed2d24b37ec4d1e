SELECT org_id, county_code, name AS county
FROM (SELECT org_id, unnest(county_codes) AS county_code
      FROM organizations SEMI JOIN curated_organizations USING (org_id))
JOIN code_lists ON list_name = 'county' AND code = county_code
