SELECT DISTINCT ON (report_id, a.place)
       report_id, a.place::INTEGER AS attendee_position, p.person_id,
       -- The distance function counts bytes, so each distinct character is first replaced by a single byte.
       levenshtein(array_to_string([chr(list_position(typed || listed, c)) FOR c IN typed], ''),
                   array_to_string([chr(list_position(typed || listed, c)) FOR c IN listed], '')
       )::INTEGER AS edit_distance
FROM live_reports v
JOIN (SELECT *, split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS typed
      FROM attendee_elements) a ON a.version_id = v.version_id
JOIN (SELECT *, split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS listed
      FROM live_people) p ON p.referral_id = v.referral_id AND p.relationship = a.relationship
WHERE p.person_id IS NOT NULL AND edit_distance <= 2
  AND NOT EXISTS (FROM live_people e WHERE e.referral_id = v.referral_id AND e.relationship = a.relationship
                    AND e.first_name = a.first_name AND e.last_name = a.last_name)
ORDER BY edit_distance, p.place
