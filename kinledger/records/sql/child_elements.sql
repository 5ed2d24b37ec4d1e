SELECT version_id, place, e->>'childPersonId' AS person_id, e->>'childFirstName' AS first_name,
       e->>'childLastName' AS last_name, e->>'childOpd' AS removal_text, e->>'initialVisitOutcome' AS outcome,
       TRY_CAST(regexp_extract(removal_text, '^\d{4}-\d\d-\d\d') AS DATE) AS own_date
FROM (SELECT version_id, unnest(items) AS e, generate_subscripts(items, 1) AS place
      FROM (SELECT version_id, json_extract(if(json_valid(child_details), child_details, NULL), '$[*]') AS items
            FROM service_referrals))
