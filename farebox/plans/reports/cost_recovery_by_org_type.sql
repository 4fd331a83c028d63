-- Fare recovery per organization type.
SELECT org_type, count(DISTINCT agency_id) AS agencies, count(*) AS row_count,
       sum(r.fares) AS fares, sum(r.expenses) AS expenses,
       sum(r.fares) / sum(r.expenses) AS recovery_ratio, median(r.fares / r.expenses) AS median_ratio
FROM ${row_figures} r LEFT JOIN ${agency_types} USING (agency_id)
WHERE agency_id IS NOT NULL AND r.fares IS NOT NULL AND r.expenses > 0
GROUP BY org_type
