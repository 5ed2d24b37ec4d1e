SELECT * FROM timeline_stages ANTI JOIN foreign_referral_ids USING (referral_id) WHERE referral_id IS NOT NULL
