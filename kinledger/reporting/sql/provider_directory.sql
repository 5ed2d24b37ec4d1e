SELECT org_id, provider_name, contact_name, phone, email, billing_address, city, state, postal_code, provider_number,
       open_saturday::INTEGER AS open_saturday, open_sunday::INTEGER AS open_sunday, bilingual_type,
       (SELECT name FROM code_lists WHERE list_name = 'bilingual_type' AND code = bilingual_type) AS bilingual_label,
       languages, holiday_type,
       (SELECT c.name FROM code_lists c WHERE list_name = 'holiday_type' AND code = holiday_type) AS holiday_label,
       holidays_closed, searchable::INTEGER AS searchable, routing_org::INTEGER AS routing_org,
       has_social_workers::INTEGER AS has_social_workers, created_at, updated_at, deleted_at
FROM curated_organizations JOIN provider_identities USING (org_id)
