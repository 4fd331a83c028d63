-- The versions whose riders differ from the version before by more than half.
SELECT record_id, report_id, ntd_id, riders,
       lag(record_id) OVER versions AS prior_record_id, lag(riders) OVER versions AS prior_riders
FROM (SELECT DISTINCT * FROM feed_records WHERE riders IS NOT NULL)
WINDOW versions AS (PARTITION BY report_id ORDER BY updated_at, record_id)
QUALIFY 2 * abs(riders - prior_riders) > abs(prior_riders)
