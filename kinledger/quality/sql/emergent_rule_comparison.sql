SELECT EXISTS (FROM organization_routes o WHERE o.org_id = routing_org_id AND o.by_phrase) AS by_phrase,
       EXISTS (FROM organization_routes o WHERE o.org_id = routing_org_id AND o.by_prefix) AS by_prefix,
       EXISTS (FROM organization_routes o WHERE o.org_id = routing_org_id AND o.by_queue) AS by_queue,
       coalesce(routing_org_id BETWEEN 339 AND 343, false) AS by_id,
       count(*) AS referral_count, count(DISTINCT routing_org_id) AS organization_count
FROM live_referrals
GROUP BY 1, 2, 3, 4
