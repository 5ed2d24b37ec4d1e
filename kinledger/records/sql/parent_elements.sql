SELECT version_id, place, e->>'parentId' AS person_id, e->>'parentFirstName' AS first_name,
       e->>'parentLastName' AS last_name
FROM (SELECT version_id, unnest(items) AS e, generate_subscripts(items, 1) AS place
      FROM (SELECT version_id, json_extract(if(json_valid(parent_details), parent_details, NULL), '$[*]') AS items
            FROM service_referrals))
