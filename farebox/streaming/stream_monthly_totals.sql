-- The totals of the newest records.
SELECT coalesce(nullif(upper(replace(trim(hq_state, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS state,
       mode_code, year, month, count(*) AS reports, sum(r.riders) AS riders,
       sum(r.riders) FILTER (vehicle_hours > 0)
           / sum(vehicle_hours) FILTER (vehicle_hours > 0 AND r.riders IS NOT NULL) AS riders_per_hour
FROM ${current_records} r
WHERE report_date IS NOT NULL
GROUP BY ALL
