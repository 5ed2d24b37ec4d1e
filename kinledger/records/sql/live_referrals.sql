SELECT * FROM current_referrals SEMI JOIN curated_organizations USING (org_id) WHERE form_version = 'Ingested'
