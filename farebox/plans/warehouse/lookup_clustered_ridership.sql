-- The fact rows of every agency and month that the feed mentions.
SELECT ntd_id AS agency_id, year, month, count(row_no) AS fact_rows, sum(rider) AS riders
FROM (SELECT DISTINCT ntd_id, year(report_date) AS year, month(report_date) AS month
      FROM feed_records
      WHERE ntd_id IS NOT NULL AND report_date IS NOT NULL)
LEFT JOIN ${month_cells} USING (ntd_id, year, month)
GROUP BY ALL
