SELECT version_id, place, e->>'direction' AS direction, e->>'driver' AS driver, e->>'child' AS child,
       e->>'startTime' AS start_clock, e->>'endTime' AS end_clock, e->>'distance' AS distance,
       TRY_CAST(regexp_replace(distance, '[^0-9.]', '', 'g') AS DOUBLE) AS miles,
       regexp_extract(start_clock, '(?i)^(0?[1-9]|1[0-2]|00):([0-5]\d) ?([ap])m?$', ['h', 'm', 'half']) AS s,
       regexp_extract(end_clock, '(?i)^(0?[1-9]|1[0-2]|00):([0-5]\d) ?([ap])m?$', ['h', 'm', 'half']) AS f,
       TRY_CAST(s['h'] AS INT) % 12 * 60 + TRY_CAST(s['m'] AS INT) + if(s['half'] ILIKE 'p', 720, 0) AS start_minute,
       TRY_CAST(f['h'] AS INT) % 12 * 60 + TRY_CAST(f['m'] AS INT) + if(f['half'] ILIKE 'p', 720, 0) AS end_minute
FROM (SELECT version_id, unnest(items) AS e, generate_subscripts(items, 1) AS place
      FROM (SELECT version_id,
                   json_extract(if(json_valid(transport_details), transport_details, NULL), '$[*]') AS items
            FROM visit_reports))
