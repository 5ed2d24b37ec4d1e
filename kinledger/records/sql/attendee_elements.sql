SELECT version_id, place, e->>'firstName' AS first_name, e->>'lastName' AS last_name,
       e->>'relationship' AS relationship
FROM (SELECT version_id, unnest(items) AS e, generate_subscripts(items, 1) AS place
      FROM (SELECT version_id, json_extract(if(json_valid(attendees), attendees, NULL), '$[*]') AS items
            FROM visit_reports))
