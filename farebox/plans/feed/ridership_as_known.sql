-- The totals of the newest records received before each cutoff.
WITH known AS (
    SELECT as_of, report_date, riders
    FROM (SELECT DISTINCT last_day(received_at) + 1 AS as_of FROM feed_records)
    JOIN feed_records ON received_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, report_id ORDER BY updated_at DESC, record_id DESC) = 1
)
SELECT as_of, year(report_date) AS year, month(report_date) AS month, count(*) AS reports, sum(riders) AS riders
FROM known
WHERE report_date IS NOT NULL
GROUP BY ALL
