SELECT provider_id AS organization_id, name, phone, address FROM case_documents WHERE collection_name = 'providers'
