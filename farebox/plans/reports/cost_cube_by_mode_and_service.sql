-- Fares and cost per mile with all margins.
SELECT coalesce(mode_id, 'ALL') AS mode_id, coalesce(ending, 'ALL') AS service, count(*) AS row_count,
       sum(r.fares) AS fares, sum(r.expenses) AS expenses, sum(r.miles) AS miles,
       sum(r.fares) / sum(r.miles) AS fare_per_mile, sum(r.expenses) / sum(r.miles) AS cost_per_mile
FROM (SELECT *, if(right(tos, 2) IN ('DO', 'PT', 'TX', 'TN'), right(tos, 2), 'OTHER') AS ending FROM ${row_figures}) r
WHERE agency_id IS NOT NULL AND r.fares IS NOT NULL AND r.expenses IS NOT NULL AND r.miles > 0
GROUP BY CUBE (r.mode_id, ending)
HAVING count(*) > 0
