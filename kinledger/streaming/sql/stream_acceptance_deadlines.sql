WITH steps AS (
    SELECT * FROM timeline_stages WHERE deleted_at IS NULL AND referral_id IS NOT NULL
), queued AS (
    SELECT referral_id, min(created_at) AS queued_at
    FROM steps WHERE stage_type = 7 AND created_at IS NOT NULL GROUP BY ALL
)
SELECT *,
       CASE WHEN accepted_at <= queued_at + INTERVAL 72 HOUR THEN 'on_time'
            WHEN accepted_at IS NOT NULL THEN 'late'
            WHEN TIMESTAMP '2025-01-01' > queued_at + INTERVAL 72 HOUR THEN 'overdue'
            ELSE 'waiting' END AS status
FROM (SELECT *, (SELECT min(stage_ts) FROM steps s
                 WHERE s.referral_id = q.referral_id AND stage_type = 8 AND stage_ts >= queued_at) AS accepted_at
      FROM queued q)
