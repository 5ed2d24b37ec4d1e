SELECT org_id, label,
       contains(label, 'Emergent 72-hour initial visit') AS by_phrase,
       starts_with(label, 'Emergent') AS by_prefix,
       by_prefix AND NOT ends_with(label, '(Region 1)') AND NOT ends_with(label, '(Region 2)') AS by_queue
FROM (SELECT org_id, unnest(route_labels) AS label FROM organizations)
