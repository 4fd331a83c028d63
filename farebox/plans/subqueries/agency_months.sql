-- Riders per agency and month, from the master.
SELECT ntd_id AS agency_id, year, month, day, CAST(sum(rider) AS BIGINT) AS riders
FROM ${rider_cells}
WHERE ntd_id IS NOT NULL
GROUP BY ALL
