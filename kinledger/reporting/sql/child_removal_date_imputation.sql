WITH openers AS (
    SELECT person_id, known_date, min(referral_id) AS referral_id
    FROM child_referral_roster WHERE is_emergent = 0 AND known_date IS NOT NULL GROUP BY ALL
), ordinary AS (
    SELECT referral_id, person_id, own_date,
           coalesce(known_date,
                    (SELECT arg_max(o.known_date, o.referral_id) FROM openers o
                     WHERE o.person_id = r.person_id AND o.referral_id < r.referral_id),
                    start_date) AS removal_date
    FROM child_referral_roster r WHERE is_emergent = 0
), closers AS (
    SELECT person_id, removal_date, max(referral_id) AS referral_id
    FROM ordinary WHERE removal_date IS NOT NULL GROUP BY ALL
), urgent AS (
    SELECT *,
           (SELECT arg_min(c.removal_date, c.referral_id) FROM closers c
            WHERE c.person_id = r.person_id AND c.referral_id > r.referral_id) AS next_date,
           (SELECT count(*) FROM closers c WHERE c.person_id = r.person_id) AS closer_count
    FROM child_referral_roster r WHERE is_emergent = 1
)
SELECT *, if(own_date IS NULL AND removal_date IS NOT NULL, 1, 0) AS is_imputed
FROM (FROM ordinary
      UNION ALL
      SELECT referral_id, person_id, own_date,
             CASE WHEN next_date IS NULL THEN coalesce(known_date, start_date)
                  WHEN closer_count > 1 AND known_date < next_date THEN known_date
                  ELSE next_date END
      FROM urgent)
