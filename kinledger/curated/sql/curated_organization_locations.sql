SELECT site.location_id, org_id, site.name, site.street_address, site.city, site.postal_code, site.phone,
       site.is_primary, site.hours_json, site.deleted_at
FROM (SELECT org_id, unnest(locations) AS site FROM organizations SEMI JOIN curated_organizations USING (org_id))
WHERE site IS NOT NULL
