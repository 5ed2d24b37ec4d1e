SELECT version_id, unnest(items) AS issue, generate_subscripts(items, 1) AS place
FROM (SELECT version_id, json_extract(if(json_valid(safety_issues), safety_issues, NULL), '$[*]') AS items
      FROM service_referrals)
