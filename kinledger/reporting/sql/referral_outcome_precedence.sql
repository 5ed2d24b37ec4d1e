SELECT DISTINCT ON (referral_id) referral_id, code AS outcome_code, outcome
FROM child_referral_roster JOIN text_codes ON list_name = 'outcome' AND name = outcome
ORDER BY code
