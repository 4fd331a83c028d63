-- Riders per service and month, from the master.
SELECT ntd_id, mode_code, tos, year, month, day, CAST(sum(rider) AS BIGINT) AS riders
FROM ${rider_cells}
WHERE ntd_id IS NOT NULL AND mode_code IS NOT NULL AND tos IS NOT NULL
GROUP BY ALL
