SELECT * FROM current_reports SEMI JOIN live_referrals USING (referral_id)
