SELECT report_id, v.referral_id, provider_id, held_from, held_until
FROM live_reports v
LEFT JOIN provider_tenures t ON t.referral_id = v.referral_id AND v.created_at BETWEEN held_from AND held_until
