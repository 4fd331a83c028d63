-- Riders per agency and month, from the current feed records.
SELECT ntd_id AS agency_id, year, month, sum(riders) AS riders
FROM ${current_records}
WHERE ntd_id IS NOT NULL AND report_date IS NOT NULL AND riders IS NOT NULL
GROUP BY ALL
