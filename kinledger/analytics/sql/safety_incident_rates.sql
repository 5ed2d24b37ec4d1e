WITH flags AS (
    SELECT referral_id, coalesce(max(COLUMNS([
               'anger_outbursts', 'inappropriate_touching', 'inappropriate_conversation', 'substance_abuse',
               'leave_with_child', 'threatening_behavior', 'medically_complex', 'restraining_order',
               'domestic_violence', 'other'])), 0) = 1
    FROM live_referrals LEFT JOIN visitation_referral_participant USING (referral_id)
    GROUP BY referral_id
),
activity AS (
    SELECT referral_id, coalesce(supervision_level, 'unknown') AS supervision_level,
           (SELECT count(*) FROM current_reports v
            WHERE v.referral_id = r.referral_id AND v.state = 'approved' AND is_attended) AS visit_count,
           (SELECT count(*) FROM incident_reports i
            WHERE i.referral_id = r.referral_id AND i.deleted_at IS NULL) AS incident_count
    FROM live_referrals r
)
SELECT issue, is_flagged, supervision_level, count(*) AS referrals, sum(visit_count)::BIGINT AS visits,
       sum(incident_count)::BIGINT AS incidents, count(*) FILTER (incident_count > 0) AS referrals_with_incident,
       1000 * incidents / nullif(visits, 0) AS incidents_per_1000
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (referral_id)) INTO NAME issue VALUE is_flagged)
JOIN activity USING (referral_id)
GROUP BY issue, is_flagged, supervision_level
