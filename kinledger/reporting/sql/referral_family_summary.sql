SELECT referral_id,
       count(DISTINCT c.person_id) AS child_count,
       count(DISTINCT p.person_id) AS parent_count,
       max(1) FILTER ((issue->>'angerOutbursts') = 'true') AS anger_outbursts,
       max(1) FILTER ((issue->>'inappropriateConversation') = 'true') AS inappropriate_conversation,
       max(1) FILTER ((issue->>'restrainingOrder') = 'true') AS restraining_order,
       max(1) FILTER ((issue->>'domesticViolence') = 'true') AS domestic_violence
FROM current_referrals
JOIN child_elements c USING (version_id)
JOIN parent_elements p USING (version_id)
JOIN safety_elements USING (version_id)
WHERE form_version = 'Ingested'
GROUP BY ALL
