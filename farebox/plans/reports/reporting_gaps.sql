-- The runs of missing months between two totals.
SELECT ntd_id, mode_code, tos, CAST(before + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(day - INTERVAL 1 MONTH AS DATE) AS gap_end, datediff('month', before, day) - 1 AS gap_months
FROM (SELECT *, lag(day) OVER (PARTITION BY ntd_id, mode_code, tos ORDER BY day) AS before FROM ${service_months})
WHERE gap_months > 0
