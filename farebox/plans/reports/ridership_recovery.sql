-- The trough and the recovery of every agency against 2019.
WITH totals AS ${agency_months}, ratios AS (
    SELECT agency_id, t.day, t.riders / b.riders AS ratio,
           first(t.day) OVER (PARTITION BY agency_id ORDER BY ratio, t.day) AS trough_month
    FROM totals t JOIN totals b USING (agency_id, month)
    WHERE t.year >= 2020 AND b.year = 2019 AND b.riders > 0
)
SELECT agency_id, trough_month, min(ratio) AS trough_ratio,
       min(day) FILTER (day > trough_month AND ratio >= 0.9) AS recovered_month, arg_max(ratio, day) AS latest_ratio
FROM ratios
GROUP BY agency_id, trough_month
