SELECT DISTINCT party_id, p.incident_id, c.person_id, p.last_name || ', ' || p.first_name AS party_name, party_type,
       kind.name AS role, birth_date, date_part('year', age(incident_date, birth_date))::INTEGER AS age
FROM incident_parties p
JOIN incident_report_detail i ON i.incident_id = p.incident_id AND incident_date IS NOT NULL
LEFT JOIN live_people c ON c.referral_id = i.referral_id AND c.relationship = if(party_type = 1, 'Child', NULL)
                       AND lower(c.first_name) = lower(p.first_name) AND lower(c.last_name) = lower(p.last_name)
                       AND c.person_id IS NOT NULL
LEFT JOIN code_lists kind ON kind.list_name = 'party_type' AND kind.code = party_type AND kind.deleted_at IS NULL
