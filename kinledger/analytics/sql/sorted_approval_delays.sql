SELECT org_id, list_sort(list(date_diff('microsecond', submitted_at, approved_at) / 3.6e9)) AS hours
FROM current_reports JOIN live_referrals USING (referral_id)
WHERE state = 'approved' AND approved_at >= submitted_at
GROUP BY org_id
