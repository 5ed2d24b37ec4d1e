WITH RECURSIVE listings AS (
    SELECT DISTINCT referral_id, person_id FROM live_people WHERE person_id <> ''
), links AS (
    SELECT DISTINCT a.referral_id AS here, b.referral_id AS there FROM listings a JOIN listings b USING (person_id)
), reach(referral_id, reached) AS (
    SELECT referral_id, referral_id FROM live_referrals
    UNION
    SELECT there, reached FROM reach JOIN links ON here = referral_id WHERE reached < there
), members AS (
    SELECT referral_id, min(reached) AS network_id FROM reach GROUP BY ALL
)
SELECT referral_id, network_id, referral_count, person_count
FROM members
JOIN (SELECT network_id, count(DISTINCT referral_id) AS referral_count, count(DISTINCT person_id) AS person_count
      FROM members LEFT JOIN listings USING (referral_id) GROUP BY ALL) USING (network_id)
