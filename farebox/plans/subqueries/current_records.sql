-- The newest record of every report.
SELECT *, year(report_date) AS year, month(report_date) AS month
FROM feed_records
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_at DESC, record_id DESC) = 1
