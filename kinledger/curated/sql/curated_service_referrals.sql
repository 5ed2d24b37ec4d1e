SELECT *,
       form_version = 'Ingested' AS is_ingested,
       service_type = 'Sibling' AS is_sibling,
       service_type = 'Parent / Child' AS is_parent_child,
       service_type = 'Transportation Only' AS is_transport_only,
       service_type = 'Parent / Child with Transportation' AS is_parent_child_transport,
       service_type = 'Sibling with Transportation' AS is_sibling_transport,
       row_number() OVER (PARTITION BY referral_id ORDER BY version_id)::INTEGER AS version_rank
FROM service_referrals SEMI JOIN curated_organizations USING (org_id)
